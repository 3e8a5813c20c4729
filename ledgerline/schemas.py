"""Declared schemas: landed inputs and the five warehouse tables.

Schemas are declared once and never inferred. ``REQUIRED`` lists the columns a
warehouse table may not hold NULL in; ``PARTITION_DAY`` names the day each table
is partitioned by (a derived ``*_day`` column for timestamp-keyed tables).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """Build a StructType from 'name type, ...' without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()]))
    return T.StructType(fields)


RAW_BARS = _schema(
    "ingest_seq bigint, symbol string, date date, open string, high string, low string, "
    "close string, volume string, extraction_timestamp timestamp"
)
BAR_BODIES = _schema("payload_id bigint, symbol string, body string, fetched_at timestamp")
QUOTE_BODIES = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("coin_ids", T.ArrayType(T.StringType())),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
HISTORY_BODIES = _schema("payload_id bigint, coin_id string, days int, body string, fetched_at timestamp")
NEWS_PAGES = _schema(
    "page_id bigint, site string, symbol string, page_url string, html string, fetched_at timestamp"
)
RAW_NEWS = _schema(
    "ingest_seq bigint, symbol string, title string, url string, source string, scraped_at timestamp"
)
RAW_QUOTES = _schema(
    "crypto_id string, price_usd string, market_cap string, volume_24h double, change_24h double, "
    "timestamp timestamp"
)
HOLDINGS = T.StructType(
    [
        T.StructField("holding_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("quantity", T.DecimalType(18, 8)),
        T.StructField("purchase_price", T.DecimalType(18, 2)),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LANDED = {
    "raw_bars": RAW_BARS,
    "bar_bodies": BAR_BODIES,
    "quote_bodies": QUOTE_BODIES,
    "history_bodies": HISTORY_BODIES,
    "news_pages": NEWS_PAGES,
    "raw_news": RAW_NEWS,
    "raw_quotes": RAW_QUOTES,
    "holdings": HOLDINGS,
}

STOCK_PRICES = _schema(
    "date date, symbol string, open double, high double, low double, close double, volume bigint, "
    "daily_return double, price_range double, price_change double, price_change_pct double, "
    "ma_7 double, ma_30 double, volatility_30d double, extraction_timestamp timestamp, "
    "transformed_at timestamp"
)
CRYPTO_PRICES = _schema(
    "timestamp timestamp, crypto_id string, price_usd double, market_cap double, volume_24h double, "
    "change_24h double, price_category string, transformed_at timestamp"
)
MARKET_NEWS = _schema(
    "symbol string, title string, url string, source string, title_length bigint, "
    "has_earnings boolean, has_merger boolean, has_acquisition boolean, has_revenue boolean, "
    "has_profit boolean, has_loss boolean, has_growth boolean, has_decline boolean, "
    "has_bullish boolean, has_bearish boolean, scraped_at timestamp, transformed_at timestamp"
)
USER_PORTFOLIO = _schema(
    "holding_id bigint, user_id bigint, symbol string, quantity double, purchase_price double, "
    "purchase_date date, asset_type string, cost_basis double, holding_days bigint, "
    "created_at timestamp, extraction_timestamp timestamp, transformed_at timestamp"
)
PIPELINE_METRICS = _schema(
    "pipeline_run_id string, table_name string, records_extracted bigint, records_transformed bigint, "
    "records_loaded bigint, errors bigint, execution_time_seconds double, status string, "
    "error_message string, run_timestamp timestamp"
)

WAREHOUSE = {
    "stock_prices": STOCK_PRICES,
    "crypto_prices": CRYPTO_PRICES,
    "market_news": MARKET_NEWS,
    "user_portfolio": USER_PORTFOLIO,
    "pipeline_metrics": PIPELINE_METRICS,
}

REQUIRED = {
    "stock_prices": ("date", "symbol", "close"),
    "crypto_prices": ("timestamp", "crypto_id", "price_usd"),
    "market_news": ("symbol", "title"),
    "user_portfolio": ("user_id", "symbol", "quantity", "purchase_price"),
    "pipeline_metrics": ("pipeline_run_id", "table_name", "run_timestamp"),
}

# Day partitioning: (partition column, source column). A timestamp source is
# partitioned by its UTC day in a derived column.
PARTITION_DAY = {
    "stock_prices": ("date", "date"),
    "crypto_prices": ("timestamp_day", "timestamp"),
    "market_news": ("scraped_day", "scraped_at"),
    "user_portfolio": None,
    "pipeline_metrics": ("run_day", "run_timestamp"),
}

# Business keys of the keyed appends.
KEYS = {
    "stock_prices": ("symbol", "date"),
    "market_news": ("symbol", "title"),
}
