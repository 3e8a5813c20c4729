"""Coin spot quotes: cleaning, price categories and dashboard reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money_text, parse_number, percent_text
from ledgerline.operators.rolling import ordered_position
from ledgerline.session import as_of_column

# Right-closed price bins: (0, 100] low, (100, 1000] medium, (1000, 10000] high,
# above 10000 very_high; zero, negative and NULL prices get no category.
CATEGORY_EDGES = ((10000.0, "very_high"), (1000.0, "high"), (100.0, "medium"), (0.0, "low"))

CRYPTO_PRICE_COLUMNS = (
    "timestamp",
    "crypto_id",
    "price_usd",
    "market_cap",
    "volume_24h",
    "change_24h",
    "price_category",
    "transformed_at",
)
QUOTE_VALUE_COLUMNS = ("price_usd", "market_cap", "volume_24h", "change_24h", "price_category")


def _no_nan(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def price_category(price: Column | str) -> Column:
    """Right-closed bin label of a price."""
    p = F.col(price) if isinstance(price, str) else price
    expr = None
    for edge, label in CATEGORY_EDGES:
        cond = p > F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def categorize_quotes(raw: DataFrame) -> DataFrame:
    """Each staged quote with its parsed price and price category, duplicates kept."""
    price = parse_number("price_usd")
    return raw.select("crypto_id", "timestamp", price.alias("price_usd")).withColumn(
        "price_category", price_category("price_usd")
    )


def transform_quotes(raw: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Staged quotes (price and market cap as text) to ``crypto_prices`` rows."""
    typed = raw.select(
        "timestamp",
        "crypto_id",
        parse_number("price_usd").alias("price_usd"),
        parse_number("market_cap").alias("market_cap"),
        "volume_24h",
        "change_24h",
    )
    return transform_typed_quotes(typed, as_of)


def transform_typed_quotes(
    typed: DataFrame, as_of: dt.datetime | str | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Typed quotes to ``crypto_prices`` rows; NaN becomes NULL, quotes without a price are dropped.

    Columns named in ``extra`` are carried along.
    """
    clean = typed.select(
        "timestamp",
        "crypto_id",
        *[_no_nan(c).alias(c) for c in ("price_usd", "market_cap", "volume_24h", "change_24h")],
        *extra,
    ).where(F.col("price_usd").isNotNull())
    return clean.withColumns(
        {"price_category": price_category("price_usd"), "transformed_at": as_of_column(as_of)}
    ).select(*CRYPTO_PRICE_COLUMNS, *extra)


def latest_quote(prices: DataFrame) -> DataFrame:
    """Per coin, the newest timestamp and each column's newest non-NULL value.

    Values may come from different rows. Equal timestamps resolve to the larger
    value. Built from max() of (timestamp, value) pairs, so it aggregates
    partially on the map side and merges incrementally in a stream.
    """
    aggs = [F.max("timestamp").alias("timestamp")]
    for c in QUOTE_VALUE_COLUMNS:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct("timestamp", c)))[c].alias(c))
    return prices.groupBy("crypto_id").agg(*aggs)


def _coin_filter(df: DataFrame, crypto_ids: Sequence[str] | None) -> DataFrame:
    if crypto_ids is None:
        return df
    return df.where(F.col("crypto_id").isin(list(crypto_ids))) if crypto_ids else df.limit(0)


def recent_quotes(prices: DataFrame, crypto_ids: Sequence[str] | None = None, limit: int = 100) -> DataFrame:
    """The newest ``limit`` quotes of the chosen coins overall (a top-k, not per coin)."""
    cols = ["timestamp", "crypto_id", "price_usd", "market_cap", "volume_24h", "change_24h"]
    order = [
        F.col("timestamp").desc(),
        F.col("crypto_id").asc(),
        F.col("price_usd").asc(),
        F.col("market_cap").asc_nulls_first(),
        F.col("volume_24h").asc_nulls_first(),
        F.col("change_24h").asc_nulls_first(),
    ]
    return _coin_filter(prices, crypto_ids).select(*cols).orderBy(*order).limit(limit)


def price_series(prices: DataFrame) -> DataFrame:
    """Per-coin oldest-first price series with a 1-based position.

    Positions come from per-day counts, so a coin with most of the quotes is
    still numbered across many tasks.
    """
    ranked = ordered_position(
        prices.select("crypto_id", "timestamp", "price_usd"),
        ["crypto_id"],
        F.to_date("timestamp"),
        ["timestamp", "price_usd"],
    )
    return ranked.select("crypto_id", "pos", "timestamp", "price_usd").orderBy("crypto_id", "pos")


def quote_cards(latest: DataFrame) -> DataFrame:
    """Display name, formatted price and 24-hour change, and direction per coin."""
    return latest.select(
        "crypto_id",
        F.upper("crypto_id").alias("name"),
        money_text("price_usd").alias("price_text"),
        percent_text("change_24h").alias("change_text"),
        (F.col("change_24h") >= 0).alias("up"),
    )


def daily_bars(history: DataFrame) -> DataFrame:
    """One bar per coin and UTC day from overlapping price histories, with stock-like indicators.

    Of prices with the same coin and time, the one landed first counts. Frames count the days
    present; a coin's days are bounded by the calendar.
    """
    known = history.where(F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    points = known.groupBy("crypto_id", "timestamp").agg(F.min_by("price", F.struct("payload_id", "pos")).alias("price"))
    bars = points.groupBy("crypto_id", F.to_date("timestamp").alias("date")).agg(
        F.min_by("price", "timestamp").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.count("price").alias("points"),
    )
    days = Window.partitionBy("crypto_id").orderBy("date")
    month = days.rowsBetween(-29, 0)
    with_return = bars.withColumn("daily_return", F.try_divide("close", F.lag("close").over(days)) - 1)
    return with_return.withColumns(
        {
            "ma_7": F.avg("close").over(days.rowsBetween(-6, 0)),
            "ma_30": F.avg("close").over(month),
            "volatility_30d": F.stddev_samp("daily_return").over(month),
        }
    )
