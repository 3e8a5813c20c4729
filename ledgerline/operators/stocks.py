"""Daily stock bars: typing, cleaning, indicators, de-duplication and reports.

The stored ``stock_prices`` rows come from staged bars by these steps, in this
order (the order changes the numbers, so it is fixed):

1. type the text columns (:func:`coerce_bars`);
2. drop bars without a close, missing volume becomes 0 (:func:`fill_missing`);
3. per symbol, in (date, arrival) order, compute daily return, 7/30-row moving
   averages and 30-row volatility over *all* remaining rows, including rows
   that are later rejected and replayed copies (:func:`with_indicators`);
4. keep close > 0 and volume >= 0 (:func:`validate`);
5. keep the first arrival per (symbol, date).

Step 3 runs on bounded segments of each symbol's history (see
:mod:`ledgerline.operators.rolling`), so a very active ticker is spread over
many tasks; steps 3-5 share one shuffle and one sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import parse_number, parse_whole_number
from ledgerline.operators.rolling import DEFAULT_SEGMENT_ROWS, ordered_position, segment_with_halo
from ledgerline.session import as_of_column, as_of_value

PRICE_COLUMNS = ("open", "high", "low", "close")
SHORT_MA, LONG_MA, VOLATILITY_ROWS = 7, 30, 30
# Arrival-ordered windows bucket rows by this many consecutive ingest_seq values.
ARRIVAL_BUCKET = 1 << 20
# Earlier rows that the indicators of a row depend on.
LOOKBACK_ROWS = max(LONG_MA - 1, VOLATILITY_ROWS)

# Dashboard lookback ranges in calendar days; any other range starts at ALL_TIME_FLOOR.
LOOKBACK_DAYS = {"Last 7 Days": 7, "Last 30 Days": 30, "Last 90 Days": 90}
ALL_TIME_FLOOR = dt.date(2020, 1, 1)

STOCK_PRICE_COLUMNS = (
    "date",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "daily_return",
    "price_range",
    "price_change",
    "price_change_pct",
    "ma_7",
    "ma_30",
    "volatility_30d",
    "extraction_timestamp",
    "transformed_at",
)


def coerce_bars(raw: DataFrame) -> DataFrame:
    """Prices to double and volume to bigint; text that is not a number becomes NULL."""
    return raw.select(
        "ingest_seq",
        "symbol",
        "date",
        *[parse_number(c).alias(c) for c in PRICE_COLUMNS],
        parse_whole_number("volume").alias("volume"),
        "extraction_timestamp",
    )


def fill_missing(typed: DataFrame) -> DataFrame:
    """Drop bars without a close; a missing volume becomes 0."""
    return typed.where(F.col("close").isNotNull()).withColumn(
        "volume", F.coalesce(F.col("volume"), F.lit(0).cast("bigint"))
    )


def intraday_features(bars: DataFrame) -> DataFrame:
    """price_range, price_change and price_change_pct (NULL when open is NULL or 0)."""
    change = F.col("close") - F.col("open")
    return bars.withColumns(
        {
            "price_range": F.col("high") - F.col("low"),
            "price_change": change,
            "price_change_pct": F.try_divide(change, F.col("open")) * F.lit(100.0),
        }
    )


def validate(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and a non-negative volume."""
    return bars.where((F.col("close") > 0) & (F.col("volume") >= 0))


def _order(order: str) -> tuple[list[str], F.Column]:
    if order == "date":
        return ["date", "ingest_seq"], F.col("date")
    if order == "arrival":
        return ["ingest_seq"], F.floor(F.col("ingest_seq") / F.lit(ARRIVAL_BUCKET))
    raise ValueError("order must be 'date' or 'arrival'")


def with_indicators(
    filled: DataFrame,
    order: str = "date",
    segment_rows: int | None = DEFAULT_SEGMENT_ROWS,
    keep_halo: bool = False,
) -> DataFrame:
    """Add daily_return, ma_7, ma_30 and volatility_30d per symbol.

    ``order='date'`` orders each symbol by (date, ingest_seq); ``order='arrival'``
    by ingest_seq alone, which on newest-first feeds runs backwards in time.
    Frames count rows, not calendar days. ``segment_rows`` bounds the rows one
    task sorts for a symbol (see :mod:`ledgerline.operators.rolling`); it costs a
    per-day count pass and a join that, at full scale, shuffles the rows once
    more. ``segment_rows=None`` uses one plain window per symbol instead, for
    feeds known to have no dominant ticker. The result carries ``_seg`` and the
    row's position ``_pos`` within its segment (and ``_halo`` when ``keep_halo``)
    for follow-on windows in the same partitioning.
    """
    order_cols, bucket = _order(order)
    if segment_rows is None:
        # No hot ticker expected: one segment per symbol, one shuffle of the rows.
        seg = filled.withColumns({"_seg": F.lit(0).cast("bigint"), "_halo": F.lit(False)})
    else:
        seg = segment_with_halo(filled, ["symbol"], bucket, LOOKBACK_ROWS, segment_rows)
    # Segments are balanced by construction, so the window stage keeps the full
    # configured parallelism instead of letting adaptive execution merge it into
    # a few tasks (the windows are CPU-bound; small input does not mean cheap).
    tasks = int(filled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seg = seg.repartition(tasks, "symbol", "_seg")
    w = Window.partitionBy("symbol", "_seg").orderBy(*order_cols)
    with_return = seg.withColumns(
        {
            "daily_return": F.try_divide(F.col("close"), F.lag("close").over(w)) - F.lit(1.0),
            "_pos": F.row_number().over(w),
        }
    )
    out = with_return.withColumns(
        {
            "ma_7": F.avg("close").over(w.rowsBetween(-(SHORT_MA - 1), 0)),
            "ma_30": F.avg("close").over(w.rowsBetween(-(LONG_MA - 1), 0)),
            "volatility_30d": F.stddev_samp("daily_return").over(w.rowsBetween(-(VOLATILITY_ROWS - 1), 0)),
        }
    )
    if keep_halo:
        return out
    return out.where(~F.col("_halo")).drop("_halo")


def transform_bars(
    raw: DataFrame,
    as_of: dt.datetime | str | None = None,
    segment_rows: int | None = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Staged bars (prices as text) to ``stock_prices`` rows, one per (symbol, date)."""
    return transform_typed_bars(coerce_bars(raw), as_of, segment_rows)


def transform_typed_bars(
    typed: DataFrame,
    as_of: dt.datetime | str | None = None,
    segment_rows: int | None = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Typed bars (ingest_seq, symbol, date, prices, volume, extraction_timestamp) to stock_prices rows."""
    filled = fill_missing(typed)
    indicators = with_indicators(filled, "date", segment_rows)
    # The first valid arrival of a (symbol, date) is its valid row with the lowest
    # window position: positions follow (date, ingest_seq), and among replayed
    # copies the one placed first is the original whose indicators are kept. The
    # group is a prefix of the window's sort order, so no new sort is needed.
    day = Window.partitionBy("symbol", "_seg", "date")
    valid = (F.col("close") > 0) & (F.col("volume") >= 0)
    kept = (
        intraday_features(indicators)
        .withColumn("_first", F.min(F.when(valid, F.col("_pos"))).over(day))
        .where(valid & (F.col("_pos") == F.col("_first")))
    )
    return kept.withColumn("transformed_at", as_of_column(as_of)).select(
        *STOCK_PRICE_COLUMNS
    )


def transform_recent_bars(raw: DataFrame, since: dt.date, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The rows of :func:`transform_bars` dated ``since`` or later, without computing older history.

    The windows need a few rows from before. Counts per symbol and month tell from which month on
    there are enough of them, and only bars from then on are parsed, shuffled and sorted. That is
    little even for a dominant ticker, so one plain window per symbol will do.
    """
    month = F.trunc("date", "month").alias("month")
    older = raw.where(F.col("date") < F.lit(since)).where(parse_number("close").isNotNull())
    months = older.groupBy("symbol", month).agg(F.count("*").alias("n"))
    newer = Window.partitionBy("symbol").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("enough", F.coalesce(F.sum("n").over(newer), F.lit(0)) >= LOOKBACK_ROWS)
    starts = months.where("not enough").groupBy("symbol").agg(F.min("month").alias("_start"))
    needed = raw.join(starts, "symbol", "left").where(F.col("date") >= F.coalesce("_start", F.lit(since)))
    return transform_bars(needed.drop("_start"), as_of, segment_rows=None).where(F.col("date") >= F.lit(since))


def dedupe_bars(valid: DataFrame) -> DataFrame:
    """First arrival per (symbol, date) among valid bars, with partial aggregation."""
    cols = [c for c in valid.columns if c not in ("symbol", "date")]
    first = F.min_by(F.struct(*cols), F.col("ingest_seq")).alias("_first")
    return valid.groupBy("symbol", "date").agg(first).select("symbol", "date", "_first.*")


def stored_bars(raw: DataFrame, *columns: str) -> DataFrame:
    """symbol, date and the named bar values of the ``stock_prices`` rows that staged bars yield.

    For figures that need no indicators: the bars are those of :func:`transform_bars`, found
    by one aggregation instead of the ordered windows.
    """
    valid = validate(fill_missing(coerce_bars(raw)))
    return dedupe_bars(intraday_features(valid).select("symbol", "date", "ingest_seq", *columns))


# Dashboard queries over stock_prices rows


def lookback_cutoff(range_name: str, as_of: dt.datetime | str | None = None) -> dt.date:
    """First date shown for a dashboard range: as_of's date minus 7/30/90 days, else 2020-01-01."""
    days = LOOKBACK_DAYS.get(range_name)
    if days is None:
        return ALL_TIME_FLOOR
    return as_of_value(as_of).date() - dt.timedelta(days=days)


def _symbol_filter(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    if symbols is None:
        return df
    return df.where(F.col("symbol").isin(list(symbols))) if symbols else df.limit(0)


def history(
    prices: DataFrame,
    symbols: Sequence[str] | None = None,
    range_name: str = "All Time",
    as_of: dt.datetime | str | None = None,
    columns: Sequence[str] = (
        "date",
        "symbol",
        "close",
        "volume",
        "daily_return",
        "ma_7",
        "ma_30",
        "price_change_pct",
    ),
) -> DataFrame:
    """Chosen symbols' bars since the lookback cutoff, newest first, then by symbol.

    Pass stored or freshly transformed rows: indicators must already cover the
    full history, so the date filter is applied only here.
    """
    cutoff = lookback_cutoff(range_name, as_of)
    rows = _symbol_filter(prices, symbols).where(F.col("date") >= F.lit(cutoff))
    return rows.select(*columns).orderBy(F.col("date").desc(), F.col("symbol").asc())


def avg_price_change(prices: DataFrame) -> DataFrame:
    """Mean over symbols of each symbol's mean price_change_pct."""
    per_symbol = prices.groupBy("symbol").agg(F.avg("price_change_pct").alias("m"))
    return per_symbol.agg(F.avg("m").alias("avg_change"))


def total_volume(prices: DataFrame) -> DataFrame:
    """Exact total volume and the same in billions."""
    total = prices.agg(F.sum("volume").cast("bigint").alias("total_volume"))
    return total.withColumn("total_volume_billions", F.col("total_volume") / F.lit(1e9))


def coverage(prices: DataFrame) -> DataFrame:
    """Distinct symbols and stored bars."""
    return prices.agg(
        F.count_distinct("symbol").cast("bigint").alias("num_stocks"),
        F.count(F.lit(1)).cast("bigint").alias("data_points"),
    )


def daily_volume(prices: DataFrame) -> DataFrame:
    """Volume per (date, symbol)."""
    return prices.groupBy("date", "symbol").agg(F.sum("volume").cast("bigint").alias("volume"))


def return_distribution(prices: DataFrame) -> DataFrame:
    """Box-plot statistics of daily_return per symbol (exact, interpolated quartiles).

    Per-symbol stored rows are bounded by the trading calendar, so exact
    percentiles hold one symbol's returns at a time.
    """
    r = F.col("daily_return")
    stats = prices.groupBy("symbol").agg(
        F.count(r).cast("bigint").alias("n"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
        F.percentile(r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    stats = stats.select(
        "symbol",
        "n",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    stats = stats.withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * F.col("_iqr"),
            "_hi": F.col("q3") + F.lit(1.5) * F.col("_iqr"),
        }
    )
    values = prices.where(r.isNotNull()).select("symbol", "daily_return")
    fenced = stats.join(values, "symbol", "left")
    inside_lo = r >= F.col("_lo")
    inside_hi = r <= F.col("_hi")
    return fenced.groupBy("symbol", "n", "min", "q1", "median", "q3", "max").agg(
        F.min(F.when(inside_lo, r)).alias("lower_whisker"),
        F.max(F.when(inside_hi, r)).alias("upper_whisker"),
        F.count(F.when(~inside_lo | ~inside_hi, F.lit(1))).cast("bigint").alias("outliers"),
    )


def return_quartiles_approx(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of daily_return per symbol from a mergeable sketch.

    Rank error is at most n / accuracy; every value returned is one of the
    symbol's own returns.
    """
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy)
    return prices.groupBy("symbol").agg(F.count(r).cast("bigint").alias("n"), q.alias("_q")).select(
        "symbol",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def price_series(prices: DataFrame) -> DataFrame:
    """Per-symbol oldest-first series of close and both averages, with 1-based pos.

    Stored rows are one per symbol and trading day, so the calendar bounds each window.
    """
    pos = F.row_number().over(Window.partitionBy("symbol").orderBy("date")).cast("bigint")
    series = prices.select("symbol", pos.alias("pos"), "date", "close", "ma_7", "ma_30")
    return series.orderBy("symbol", "pos")


# Upkeep of the stored history


def missing_ranges(bars: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol has no bar between its first and last one.

    A trading day is one on which any symbol has a bar, so the calendar comes from the bars
    and bounds both windows.
    """
    calendar = Window.orderBy("date")
    days = bars.select("date").distinct().select(
        "date",
        F.row_number().over(calendar).alias("_n"),
        F.lag("date").over(calendar).alias("_before"),
        F.lead("date").over(calendar).alias("_after"),
    )
    own = Window.partitionBy("symbol").orderBy("date")
    steps = bars.select("symbol", "date").distinct().join(days, "date").select(
        "symbol",
        F.col("_after").alias("gap_start"),
        F.lead("_before").over(own).alias("gap_end"),
        (F.lead("_n").over(own) - F.col("_n") - 1).cast("bigint").alias("missing_days"),
    )
    return steps.where("missing_days > 0")


def revisions(valid: DataFrame) -> DataFrame:
    """Bars that arrived with different closes: the first one, which is stored, and the latest."""
    seq = F.col("ingest_seq")
    arrived = valid.groupBy("symbol", "date").agg(
        F.min_by("close", seq).alias("stored_close"),
        F.max_by("close", seq).alias("latest_close"),
        F.count_distinct("close").cast("bigint").alias("closes"),
        F.max_by("extraction_timestamp", seq).alias("latest_fetch"),
    )
    change = (F.col("latest_close") - F.col("stored_close")) / F.col("stored_close") * 100
    return arrived.where("closes > 1").withColumn("change_pct", change)


def combine_batches(bars: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Bars of the listed symbols (default: all) as one dataset, numbered from 0 without gaps.

    The order is that of the list, then payload_id and pos. A symbol listed twice brings its
    bars twice. Counts give each symbol and body its first number, so no task sorts them all.
    """
    spark = bars.sparkSession
    if symbols is None:
        place = F.row_number().over(Window.orderBy("symbol")).cast("bigint")
        listed = bars.select("symbol").distinct().select(place.alias("_place"), "symbol")
    else:
        listed = spark.createDataFrame(list(enumerate(symbols)), "_place bigint, symbol string")
    rows = bars.join(listed, "symbol")
    earlier = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_place").count().select("_place", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    numbered = ordered_position(rows, ["_place"], F.col("payload_id"), ["pos"], "_pos").join(starts, "_place")
    return numbered.select(
        (F.col("_start") + F.col("_pos") - 1).alias("row_no"),
        "payload_id", "pos", "date", "symbol", *PRICE_COLUMNS, "volume", "extraction_timestamp",
    )


def moving_average_backtest(prices: DataFrame) -> DataFrame:
    """Per symbol, what holding it only while its 7-day average is above its 30-day one would have
    returned, beside always holding it.

    A bar's averages decide about the next bar, so no day acts on its own close. Trading is free.
    The window sorts one bar a day and symbol, so a symbol that is fetched often costs no more.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    above = F.col("ma_7") > F.col("ma_30") * (1 + 1e-9)  # equal averages differ in their last digits

    def held(days_ago: int) -> Column:
        return F.coalesce(F.lag(above, days_ago + 1).over(by_day), F.lit(False))

    days = prices.select("symbol", "date", "close", held(0).alias("held"), held(1).alias("held_before"), F.ln(F.col("close") / F.lag("close").over(by_day)).alias("growth"))
    return days.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if("held").alias("bars_held"),
        F.count_if(F.col("held") & ~F.col("held_before")).alias("trades"),
        F.expm1(F.coalesce(F.sum(F.when(F.col("held"), F.col("growth"))), F.lit(0.0))).alias("strategy_return"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("hold_return"),
    )
