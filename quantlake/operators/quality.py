"""Raw-layer data-quality checks, the report and the gate.

The seven checks run on the raw bars as delivered (typed, nothing removed):

=====================  ==================================================
schema_completeness    the seven required columns are present
null_values            no NULL or NaN in open, high, low, close, volume
price_integrity        no high < low, open/close outside [low, high],
                       or close <= 0 (a NULL comparison is never a breach)
volume_positive        no volume <= 0
minimum_row_count      every ticker has at least 20 rows
data_freshness         the newest bar date is within 7 days of ``as_of``
no_duplicates          no (ticker, date) delivered more than once
=====================  ==================================================

All data checks come from one scan, aggregated by bar key (map-side
combined, so heavily repeated keys cost little), then by ticker, then into a
single row of metrics. The report's seven rows are built from that row inside
Spark; only the gate decision collects them to the driver.

A missing required column fails ``schema_completeness`` and every check that
needs the column, and the report is still returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake import schemas
from quantlake.functions import nan_to_null
from quantlake.operators.gate import prices_contradict

CHECK_NAMES = (
    "schema_completeness", "null_values", "price_integrity", "volume_positive",
    "minimum_row_count", "data_freshness", "no_duplicates",
)
MIN_ROWS_PER_TICKER = 20
FRESHNESS_DAYS = 7
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")

#: Which required columns each check reads.
CHECK_NEEDS = {
    "null_values": VALUE_COLUMNS,
    "price_integrity": ("open", "high", "low", "close"),
    "volume_positive": ("volume",),
    "minimum_row_count": ("ticker",),
    "data_freshness": ("date",),
    "no_duplicates": ("ticker", "date"),
}


class QualityGateError(RuntimeError):
    """Raised when a quality check fails and the run must stop."""


def missing_columns(raw: DataFrame) -> list[str]:
    present = set(raw.columns)
    return [c for c in schemas.REQUIRED_BAR_COLUMNS if c not in present]


def _complete(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Required columns, NULL-filled when absent, NaN turned into NULL."""
    present = set(raw.columns)
    cols = []
    for name, dtype in (("ticker", "string"), ("date", "date"), ("open", "double"),
                        ("high", "double"), ("low", "double"), ("close", "double"),
                        ("volume", "bigint")):
        c = F.col(name) if name in present else F.lit(None).cast(dtype)
        if dtype == "double":
            c = nan_to_null(c.cast("double"))
        cols.append(c.alias(name))
    return raw.select(*per, *cols)


def check_metrics(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row (for each value of ``per``) of metrics behind the data checks."""
    bars = _complete(raw, per)
    per_key = bars.groupBy(*per, "ticker", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in VALUE_COLUMNS],
        F.count_if(prices_contradict()).alias("breaches"),
        F.count_if(F.col("volume") <= 0).alias("bad_volume"),
    )
    sums = ["rows", *[f"null_{c}" for c in VALUE_COLUMNS], "breaches", "bad_volume"]
    per_ticker = per_key.groupBy(*per, "ticker").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.sum(F.col("rows") - 1).alias("surplus"),
        F.max("date").alias("latest_date"),
    )
    short = F.col("ticker").isNotNull() & (F.col("rows") < MIN_ROWS_PER_TICKER)
    return per_ticker.groupBy(*per).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums + ["surplus"]],
        F.max("latest_date").alias("latest_date"),
        F.count_if(short).cast("bigint").alias("short_tickers"),
    )


def short_tickers(raw: DataFrame) -> DataFrame:
    """Tickers with fewer than 20 rows, with their row counts (NULL ignored)."""
    bars = _complete(raw)
    return (
        bars.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .where(F.col("row_count") < MIN_ROWS_PER_TICKER)
    )


def _fresh(latest_date: Column, as_of) -> Column:
    """Midnight UTC of ``latest_date`` is at or after ``as_of`` minus 7 days.

    Compared as epoch microseconds, so the session time zone plays no part.
    """
    day = 86_400_000_000
    midnight = F.unix_date(latest_date).cast("bigint") * F.lit(day)
    cutoff = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.lit(FRESHNESS_DAYS * day)
    return F.coalesce(midnight >= cutoff, F.lit(False))


def null_counts(raw: DataFrame) -> DataFrame:
    """Five rows: column_name and its NULL-or-NaN count."""
    bars = _complete(raw)
    row = bars.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in VALUE_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in VALUE_COLUMNS)
    return row.select(
        F.expr(f"stack({len(VALUE_COLUMNS)}, {pairs}) AS (column_name, null_count)")
    )


def price_integrity(raw: DataFrame) -> DataFrame:
    bars = _complete(raw)
    return bars.agg(F.count_if(prices_contradict()).cast("bigint").alias("violations")).withColumn(
        "passed", F.col("violations") == 0
    )


def volume_positive(raw: DataFrame) -> DataFrame:
    bars = _complete(raw)
    return bars.agg(F.count_if(F.col("volume") <= 0).cast("bigint").alias("bad_rows")).withColumn(
        "passed", F.col("bad_rows") == 0
    )


def data_freshness(raw: DataFrame, as_of) -> DataFrame:
    bars = _complete(raw)
    return bars.agg(F.max("date").alias("latest_date")).withColumn(
        "passed", _fresh(F.col("latest_date"), as_of)
    )


def no_duplicates(raw: DataFrame) -> DataFrame:
    bars = _complete(raw)
    per_key = bars.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("surplus_rows")
    ).withColumn("passed", F.col("surplus_rows") == 0)


def schema_completeness(spark: SparkSession, raw: DataFrame) -> DataFrame:
    missing = missing_columns(raw)
    schema = T.StructType([
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("missing", T.ArrayType(T.StringType(), False), False),
    ])
    return spark.createDataFrame([(not missing, missing)], schema)


def _findings(as_of) -> dict[str, Column]:
    """What each data check counts; it passes at 0."""
    return {
        "null_values": sum((F.col(f"null_{c}") for c in VALUE_COLUMNS), F.lit(0)),
        "price_integrity": F.col("breaches"),
        "volume_positive": F.col("bad_volume"),
        "minimum_row_count": F.col("short_tickers"),
        "data_freshness": F.when(_fresh(F.col("latest_date"), as_of), 0).otherwise(1),
        "no_duplicates": F.col("surplus"),
    }


def _facts() -> dict[str, Column]:
    """The figures behind each data check, as ``name=value`` pairs."""
    def pairs(**values) -> Column:
        return F.concat_ws(" ", *[
            F.concat(F.lit(f"{k}="), F.coalesce(v.cast("string"), F.lit("none"))) for k, v in values.items()])

    return {
        "null_values": pairs(**{c: F.col(f"null_{c}") for c in VALUE_COLUMNS}),
        "price_integrity": pairs(contradictions=F.col("breaches"), checked=F.col("rows")),
        "volume_positive": pairs(zero_or_less=F.col("bad_volume"), checked=F.col("rows")),
        "minimum_row_count": pairs(tickers=F.col("short_tickers"), needed_rows=F.lit(MIN_ROWS_PER_TICKER)),
        "data_freshness": pairs(newest=F.col("latest_date"), allowed_days=F.lit(FRESHNESS_DAYS)),
        "no_duplicates": pairs(surplus=F.col("surplus"), checked=F.col("rows")),
    }


def quality_findings(raw: DataFrame, as_of, stage: str = "raw") -> DataFrame:
    """Seven rows (stage, check_name, passed, findings, message), from one scan.

    ``findings`` is what a check counted, null if a column that it needs is missing.
    """
    return judge_metrics(check_metrics(raw), as_of, stage, missing_columns(raw))


def judge_metrics(metrics: DataFrame, as_of, stage: str, missing: list[str], per: tuple[str, ...] = ()) -> DataFrame:
    """Seven rows for every row of ``check_metrics``. ``as_of`` is a time or a column."""
    facts = _facts()

    def entry(name: str, findings: Column, message: Column) -> Column:
        lacking = [c for c in CHECK_NEEDS.get(name, ()) if c in missing]
        if lacking:
            findings, message = F.lit(None), F.lit("absent=" + ",".join(lacking))
        return F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(findings == 0, F.lit(False)).alias("passed"),
            findings.cast("bigint").alias("findings"),
            message.alias("message"),
        )

    checks = [entry("schema_completeness", F.lit(len(missing)), F.lit("absent=" + (",".join(missing) or "none")))]
    checks += [entry(name, findings, facts[name]) for name, findings in _findings(as_of).items()]
    return metrics.select(*per, F.inline(F.array(*checks))).select(
        *per, F.lit(stage).alias("stage"), "check_name", "passed", "findings", "message"
    )


def quality_report(raw: DataFrame, as_of, stage: str = "raw") -> DataFrame:
    """Seven rows (stage, check_name, passed, message), from one scan."""
    return quality_findings(raw, as_of, stage).drop("findings")


def gate_summary(report: DataFrame, run_time, stage: str = "raw") -> DataFrame:
    """One row: overall pass and the counts of passed and failed checks."""
    return report.agg(
        F.lit(stage).alias("stage"),
        F.lit(run_time).cast("timestamp").alias("checked_at"),
        F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"),
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        F.count_if(F.col("passed")).cast("bigint").alias("passed_checks"),
        F.count_if(~F.col("passed")).cast("bigint").alias("failed_checks"),
    )


def enforce_gate(report: DataFrame) -> list:
    """Collect the (seven) report rows and raise when any check failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['check_name']} [{r['message']}]" for r in failed)
        raise QualityGateError(f"run stopped by {len(failed)} of {len(rows)} checks: {detail}")
    return rows
