"""Streamed price tails equal the batch transform, however the bars are cut, and leave older rows alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import streaming
from ledgerline.operators import stocks
from ledgerline.plans import queries
from ledgerline.sources.tables import read_landed
from tests.compare import diff_rows

COLUMNS = [c for c in stocks.STOCK_PRICE_COLUMNS if c != "transformed_at"]


def same_as_batch(stored, bars) -> bool:
    want = stocks.transform_bars(bars).select(*COLUMNS)
    return not diff_rows(stored.current().select(*COLUMNS).collect(), want.collect())


def bars(spark, days, seq=0, symbol="A", close="10"):
    first = dt.date(2024, 1, 1)
    rows = [(seq + i, symbol, first + dt.timedelta(d), "9", "12", "8", f"{close}.{d}", "100", dt.datetime(2025, 1, 1)) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "ingest_seq long, symbol string, date date, open string, high string, low string, close string, volume string, extraction_timestamp timestamp")


def test_a_late_bar_changes_only_what_follows_it(spark, tmp_path):
    stored = streaming.PriceTails(spark, str(tmp_path))
    assert stored.current().count() == 0
    old = bars(spark, [*range(100), *range(101, 200)]).unionByName(bars(spark, range(5), 1000, "B"))
    late = bars(spark, [100], 2000)
    stored.add(old, 0, "2025-01-01T00:00:00")
    stored.add(late, 1, "2025-01-02T00:00:00")
    assert same_as_batch(stored, old.unionByName(late))
    stamps = stored.current().groupBy("symbol", F.to_date("transformed_at").alias("day")).agg(F.min("date"), F.count("*"))
    assert {tuple(r) for r in stamps.collect()} == {
        ("A", dt.date(2025, 1, 1), dt.date(2024, 1, 1), 100),
        ("A", dt.date(2025, 1, 2), dt.date(2024, 4, 10), 100),
        ("B", dt.date(2025, 1, 1), dt.date(2024, 1, 1), 5),
    }
    # the late bar's tail reads the month before, not the whole history
    start = stored._starts(1).first()
    assert (start.since, start.start) == (dt.date(2024, 4, 10), dt.date(2024, 3, 1))


def test_a_batch_that_stops_half_way_is_invisible_and_can_run_again(spark, tmp_path, monkeypatch):
    stored = streaming.PriceTails(spark, str(tmp_path))
    old, new = bars(spark, range(50)), bars(spark, range(40, 60), 500, close="11")
    stored.add(old, 0)
    write = streaming.PriceTails._write

    def broken(self, df, name, *rest):
        if name == "tails":
            raise OSError("made up for the test")
        write(self, df, name, *rest)

    monkeypatch.setattr(streaming.PriceTails, "_write", broken)
    with pytest.raises(OSError):
        stored.add(new, 1)
    monkeypatch.undo()
    assert same_as_batch(stored, old)
    for _ in range(2):
        stored.add(new, 1)
        assert same_as_batch(stored, old.unionByName(new))
    stored.add(bars(spark, [3], 900, close="none"), 2)
    assert same_as_batch(stored, old.unionByName(new))


@pytest.mark.parametrize("since", [dt.date(2019, 1, 1), dt.date(2024, 2, 29), dt.date(2025, 12, 31)])
def test_recent_bars_equal_those_of_the_whole_history(spark, odd_dir, since):
    raw = read_landed(spark, odd_dir, "raw_bars")
    want = stocks.transform_bars(raw).where(F.col("date") >= F.lit(since))
    assert not diff_rows(stocks.transform_recent_bars(raw, since).collect(), want.collect())
