"""Suggested metadata entries for made-up tickers, against a plain edit distance."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quantlake.operators.aliases import listed_tickers, ticker_aliases


def edits(a: str, b: str) -> int:
    """Least number of insertions, deletions, replacements and swaps of neighbours."""
    table = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i, j in itertools.product(range(1, len(a) + 1), range(1, len(b) + 1)):
        table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 2:i] == b[j - 2:j][::-1]:
            table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(a), len(b)]


def suggested(spark, used, listed):
    rows = ticker_aliases(spark.createDataFrame([(t,) for t in used], "ticker string"),
                          spark.createDataFrame([(t, "Energy") for t in listed], "ticker string, sector string"))
    return {r["ticker"]: (r["candidates"], r["distance"], r["meta_ticker"]) for r in rows.collect()}


def test_each_kind_of_edit_is_found(spark):
    found = suggested(spark, ["qrx1a", "QRX1", "QRX1AB", "QRX2A", "RQX1A", "QRA1X", "", "QRX1A", "ÄB1C", "MN"],
                      ["QRX1A", "KLM3B", "ÄB1C ", "MX", "YN"])
    own = (1, 1, "QRX1A")
    assert found == {"qrx1a": (1, 0, "QRX1A"), "QRX1": own, "QRX1AB": own, "QRX2A": own, "RQX1A": own,
                     "QRA1X": (0, None, None), "": (0, None, None), "ÄB1C": (1, 0, "ÄB1C "), "MN": (2, 1, None)}


text = st.text("aAB ", max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(used=st.sets(text, min_size=20, max_size=60), listed=st.sets(text, min_size=3, max_size=20))
def test_suggestions_equal_a_comparison_of_all_pairs(spark, used, listed):
    want = {}
    for ticker in used - listed:
        apart = {m: edits(ticker.strip(" ").upper(), m.strip(" ").upper()) for m in listed}
        least = min(apart.values())
        near = [m for m, d in apart.items() if d == least <= 1]
        want[ticker] = (len(near), least if near else None, near[0] if len(near) == 1 else None)
    assert suggested(spark, used, listed) == want


def test_tickers_of_all_tables_are_taken_once(spark):
    bars = spark.createDataFrame([("A",), ("A",), ("B",)], "ticker string")
    lists = spark.createDataFrame([(["B", None, "C", "C"],), ([],)], "tickers array<string>")
    assert sorted(r[0] for r in listed_tickers([bars, bars], [lists]).collect()) == ["A", "B", "C"]
