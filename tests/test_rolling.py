"""Segmented windows equal plain per-key windows, whatever the segment size."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import crypto, stocks
from ledgerline.operators.rolling import ordered_position
from ledgerline.sources.tables import read_landed
from tests.compare import diff_rows

COLS = ["ingest_seq", "symbol", "date", "close", "daily_return", "ma_7", "ma_30", "volatility_30d"]


def _plain(filled, order_cols):
    w = Window.partitionBy("symbol").orderBy(*order_cols)
    out = filled.withColumn("daily_return", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    return out.withColumns(
        {
            "ma_7": F.avg("close").over(w.rowsBetween(-6, 0)),
            "ma_30": F.avg("close").over(w.rowsBetween(-29, 0)),
            "volatility_30d": F.stddev_samp("daily_return").over(w.rowsBetween(-29, 0)),
        }
    )


def test_tiny_segments_match_plain_windows(spark, medium_dir):
    filled = stocks.fill_missing(stocks.coerce_bars(read_landed(spark, medium_dir, "raw_bars")))
    for order, cols in (("date", ["date", "ingest_seq"]), ("arrival", ["ingest_seq"])):
        plain = _plain(filled, cols).select(*COLS).collect()
        for size in (1, 37, 500):
            seg = stocks.with_indicators(filled, order, segment_rows=size).select(*COLS).collect()
            assert not diff_rows(seg, plain), (order, size)


def test_transform_independent_of_segment_size(spark, odd_dir):
    raw = read_landed(spark, odd_dir, "raw_bars")
    base = stocks.transform_bars(raw).collect()
    for size in (3, 64, None):
        assert not diff_rows(stocks.transform_bars(raw, segment_rows=size).collect(), base)


def test_positions_match_row_number(spark, medium_dir):
    prices = crypto.transform_quotes(read_landed(spark, medium_dir, "raw_quotes"))
    ours = ordered_position(prices, ["crypto_id"], F.to_date("timestamp"), ["timestamp", "price_usd"])
    w = Window.partitionBy("crypto_id").orderBy("timestamp", "price_usd")
    plain = prices.withColumn("pos", F.row_number().over(w))
    cols = ["crypto_id", "pos", "timestamp", "price_usd"]
    assert not diff_rows(ours.select(*cols).collect(), plain.select(*cols).collect())


bar = st.tuples(
    st.sampled_from(["A", "B", "c"]),
    st.integers(0, 12),
    st.one_of(st.none(), st.sampled_from(["0", "-1", "abc", " 5", "1e1"]), st.floats(1, 50).map(lambda x: f"{x:.3f}")),
    st.sampled_from([None, "", "-1", "7", "1.5e3"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=60), st.integers(1, 9))
def test_property_segments_never_change_results(spark, rows, size):
    data = [
        (seq, sym, dt.date(2024, 1, 1) + dt.timedelta(days=day), c, c, c, c, v, dt.datetime(2024, 2, 1))
        for seq, (sym, day, c, v) in enumerate(rows)
    ]
    raw = spark.createDataFrame(data, schemas.RAW_BARS)
    full = stocks.transform_bars(raw).collect()
    split = stocks.transform_bars(raw, segment_rows=size).collect()
    assert not diff_rows(split, full)
    keys = [(r["symbol"], r["date"]) for r in full]
    assert len(keys) == len(set(keys))
