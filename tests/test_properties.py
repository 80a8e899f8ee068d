"""Property tests: invariants that hold for any bar series."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quantlake.functions.decay import add_decayed_sums, block_size
from quantlake.operators.features import add_features
from quantlake.operators.returns import add_growth
from tests.bars import bars

SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
prices = st.floats(min_value=1.0, max_value=500.0, allow_nan=False, allow_infinity=False)


@SLOW
@given(st.lists(prices, min_size=2, max_size=120))
def test_rsi_bounded_and_drawdown_never_positive(spark, closes):
    df = add_growth(add_features(bars(spark, {"T": closes})))
    row = df.agg(
        F.min("rsi_14").alias("lo"), F.max("rsi_14").alias("hi"), F.max("drawdown").alias("dd"),
        F.min("bb_pct_rank").alias("b_lo"), F.max("bb_pct_rank").alias("b_hi"),
    ).first()
    assert row["lo"] is None or 0.0 <= row["lo"] <= row["hi"] <= 100.0
    assert row["dd"] is None or row["dd"] <= 0.0
    assert row["b_lo"] is None or 0.0 <= row["b_lo"] <= row["b_hi"] <= 1.0


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.integers(min_value=0, max_value=10**6), st.floats(min_value=0.5, max_value=0.95))
def test_decay_equals_plain_recursion_across_blocks(spark, seed, d):
    import random

    rng = random.Random(seed)
    n = 2 * block_size(d) + rng.randint(1, 50)
    xs = [rng.uniform(0.0, 10.0) for _ in range(n)]
    rows = [("T", i, x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "ticker string, i long, x double")
    out = add_decayed_sums(df, {"s": ("x", d)}, partition="ticker", order="i", row_index="i")
    got = [r["s"] for r in out.orderBy("i").collect()]
    s = 0.0
    for i, x in enumerate(xs):
        s = x + d * s
        assert abs(got[i] - s) <= 1e-12 * max(1.0, abs(s))


def test_partition_count_does_not_matter(spark):
    closes = {f"T{k}": [100.0 + ((i * (k + 3)) % 17) for i in range(70 + k)] for k in range(6)}
    base = bars(spark, closes)
    cols = ["ticker", "date", "ema_26", "rsi_14", "vwap_20d", "return_zscore", "bb_width"]
    a = add_features(base.coalesce(1)).select(*cols)
    b = add_features(base.repartition(7, "date")).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
