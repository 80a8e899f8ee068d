"""First deliveries against current ones, worked out by hand on invented bars."""

import datetime as dt

from quantlake import jobs
from tests.bars import feed_rows


def test_a_correction_changes_the_current_figures_only(spark, scratch_dir):
    first, later = dt.datetime(2021, 1, 8), dt.datetime(2021, 2, 1)

    def bar(ticker, day, close, at, extract):
        return (ticker, f"2021-01-0{day}", close, close, close, close, 100, "S", "feed", at, extract)

    rows = [bar("AAA1X", 4, 10.0, first, 1), bar("AAA1X", 5, 11.0, first, 1), bar("AAA1X", 5, 12.0, later, 2),
            bar("BBB2Y", 4, 10.0, first, 1), bar("BBB2Y", 5, 15.0, first, 1), bar("BBB2Y", 5, 15.0, later, 2),
            bar("CCC3Z", 4, float("nan"), first, 1), bar("CCC3Z", 4, float("nan"), later, 2)]
    feed_rows(spark, rows + rows[:2]).write.parquet(f"{scratch_dir}/bar_feed.parquet")
    found = {r["ticker"]: r for r in jobs.restatement_report(spark, scratch_dir).collect()}
    assert {t: tuple(r)[1:5] for t, r in found.items()} == {
        "AAA1X": (2, 1, 10.0, 20.0), "BBB2Y": (2, 0, 50.0, 50.0), "CCC3Z": (1, 0, None, None)}
    assert found["BBB2Y"]["first_sharpe_ratio"] == found["BBB2Y"]["current_sharpe_ratio"]
