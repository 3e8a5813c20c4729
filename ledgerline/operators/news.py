"""Headlines: title cleaning, keyword flags, de-duplication and sentiment reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import KEYWORDS, keyword_flags, strip_unicode
from ledgerline.session import as_of_column

MARKET_NEWS_COLUMNS = (
    "symbol",
    "title",
    "url",
    "source",
    "title_length",
    *[f"has_{k}" for k in KEYWORDS],
    "scraped_at",
    "transformed_at",
)


STAGED_COLUMNS = ("ingest_seq", "symbol", "title", "url", "source", "scraped_at")


def clean_title(raw: DataFrame) -> DataFrame:
    """Title stripped of Unicode white space at both ends, and its length in code points."""
    title = strip_unicode("title")
    return raw.withColumn("title", title).withColumn("title_length", F.length("title").cast("bigint"))


def with_flags(df: DataFrame) -> DataFrame:
    """Add the ten has_<keyword> flags from the title."""
    return df.select("*", *keyword_flags("title"))


def sentiment_label(df: DataFrame) -> DataFrame:
    """bullish if has_bullish, else bearish if has_bearish, else neutral."""
    flags = keyword_flags("title", ("bullish", "bearish"))
    labeled = df.select("*", *flags)
    return labeled.withColumn(
        "sentiment",
        F.when(F.col("has_bullish"), "bullish").when(F.col("has_bearish"), "bearish").otherwise("neutral"),
    )


def first_per_title(cleaned: DataFrame) -> DataFrame:
    """First arrival per (symbol, stripped title); NULL titles are left out.

    An aggregation rather than a ranking window, so repeated headlines collapse
    on the map side before the shuffle.
    """
    rest = [c for c in cleaned.columns if c not in ("symbol", "title", "ingest_seq")]
    first = F.min(F.struct("ingest_seq", *rest)).alias("_first")
    return (
        cleaned.where(F.col("title").isNotNull())
        .groupBy("symbol", "title")
        .agg(first)
        .select("symbol", "title", "_first.*")
    )


def transform_news(raw: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Staged headlines to ``market_news`` rows, one per (symbol, stripped title)."""
    return market_news_rows(first_per_title(clean_title(raw.select(*STAGED_COLUMNS))), as_of)


def market_news_rows(first: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Headlines with clean titles as ``market_news`` rows."""
    return with_flags(first).withColumn("transformed_at", as_of_column(as_of)).select(*MARKET_NEWS_COLUMNS)


def titles_seen(raw: DataFrame) -> DataFrame:
    """For a stream of staged headlines: each (symbol, stripped title), its first arrival, and the
    times of the first and the last micro-batch that brought it.

    The stream's state keeps this for good, so that new_titles() needs no stored table.
    """
    cleaned = clean_title(raw.select(*STAGED_COLUMNS)).where(F.col("title").isNotNull())
    rest = [c for c in cleaned.columns if c not in ("symbol", "title", "ingest_seq")]
    timed = cleaned.withColumn("seen", F.current_timestamp())  # the same throughout a micro-batch
    first = F.min(F.struct("seen", "ingest_seq", *rest)).alias("first")
    return timed.groupBy("symbol", "title").agg(first, F.max("seen").alias("last"))


def new_titles(seen: DataFrame) -> DataFrame:
    """Of the titles that a micro-batch brought, as titles_seen() gives them, those met for the first time."""
    return seen.where(F.col("first.seen") == F.col("last")).select("symbol", "title", "first.*").drop("seen")


def rejected_headlines(raw: DataFrame) -> DataFrame:
    """Headlines that cannot be stored: no title."""
    return raw.where(F.col("title").isNull()).withColumn("reason", F.lit("title is null"))


def recent(news: DataFrame, symbols: Sequence[str] | None = None, limit: int = 20) -> DataFrame:
    """The newest ``limit`` headlines of the chosen symbols, with sentiment flags."""
    rows = news
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols))) if symbols else rows.limit(0)
    top = rows.orderBy(F.col("scraped_at").desc(), F.col("symbol").asc(), F.col("title").asc()).limit(limit)
    return top.select(
        "symbol",
        "title",
        "url",
        "source",
        "scraped_at",
        F.date_format("scraped_at", "yyyy-MM-dd HH:mm").alias("scraped_minute"),
        "has_bullish",
        "has_bearish",
    )


def sentiment_counts(news: DataFrame) -> DataFrame:
    """Bullish, bearish and neutral counts as the dashboard computes them.

    neutral = rows - bullish - bearish, so a headline with both words is taken off
    twice; ``both`` and ``true_neutral`` give the corrected figures.
    """
    counts = news.agg(
        F.count_if(F.col("has_bullish")).cast("bigint").alias("bullish"),
        F.count_if(F.col("has_bearish")).cast("bigint").alias("bearish"),
        F.count_if(F.col("has_bullish") & F.col("has_bearish")).cast("bigint").alias("both"),
        F.count(F.lit(1)).cast("bigint").alias("_n"),
    )
    neutral = F.col("_n") - F.col("bullish") - F.col("bearish")
    return counts.select(
        "bullish",
        "bearish",
        neutral.alias("neutral"),
        "both",
        (neutral + F.col("both")).alias("true_neutral"),
    )


def sentiment_distribution(counts: DataFrame) -> DataFrame:
    """Three rows (Bullish, Bearish, Neutral) with each count's share of their sum."""
    long = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("Bullish").alias("sentiment"), F.col("bullish").alias("count")),
                F.struct(F.lit("Bearish").alias("sentiment"), F.col("bearish").alias("count")),
                F.struct(F.lit("Neutral").alias("sentiment"), F.col("neutral").alias("count")),
            )
        ).alias("s"),
        (F.col("bullish") + F.col("bearish") + F.col("neutral")).alias("_total"),
    )
    return long.select(
        "s.sentiment",
        "s.count",
        F.try_divide(F.col("s.count").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def keyword_returns(news: DataFrame, bars: DataFrame, max_days: int = 7) -> DataFrame:
    """How a symbol's price moved on the next trading day after headlines with each keyword.

    Each bar is filed under the days it is the next bar of (``max_days`` at most), so headlines
    find theirs by an equality join.
    """
    previous = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    earliest = F.greatest(previous, F.date_sub("date", max_days))
    after = bars.select("symbol", "date", "daily_return", earliest.alias("_from")).select(
        "symbol", F.explode(F.sequence("_from", F.date_sub("date", 1))).alias("_day"), F.col("daily_return").alias("_r")
    )
    seen = news.withColumn("_day", F.to_date("scraped_at")).join(after, ["symbol", "_day"], "left")
    r = F.col("_r")

    def figures(keyword: str, flag: Column) -> Column:
        return F.struct(
            F.lit(keyword).alias("keyword"),
            F.count_if(flag).alias("headlines"),
            F.count(F.when(flag, r)).alias("reactions"),
            F.avg(F.when(flag, r)).alias("mean_return"),
            F.avg(F.when(flag & r.isNotNull(), (r > 0).cast("double"))).alias("up_share"),
        )

    rows = [figures(k, F.col(f"has_{k}")) for k in KEYWORDS] + [figures("any", F.lit(True))]
    return seen.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
