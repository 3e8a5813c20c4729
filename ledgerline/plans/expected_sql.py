"""Plain SQL statements of what the named queries return, for cross-checking.

Each statement runs on DuckDB with the landed tables registered as views under
their own names (raw_bars, raw_quotes, raw_news, holdings, bar_bodies, ...).
They are written independently of the Spark code, straight from each query's
definition, and the tests compare both engines' results.
"""

from __future__ import annotations

from ledgerline.functions.text import KEYWORDS, WHITESPACE_CLASS

AS_OF_TS = "TIMESTAMPTZ '2026-01-02 06:00:00+00'"
AS_OF_DATE = "DATE '2026-01-02'"

_NUM = (
    rf"^[{WHITESPACE_CLASS}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[{WHITESPACE_CLASS}]*$"
)


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{_NUM}') THEN TRY_CAST(regexp_extract({c}, '{_NUM}', 1) AS DOUBLE) END)"


def _whole(c: str) -> str:
    bare = f"regexp_extract({c}, '{_NUM}', 1)"
    return (
        f"(CASE WHEN NOT regexp_matches({c}, '{_NUM}') THEN NULL "
        f"WHEN regexp_matches({bare}, '^[+-]?[0-9]+$') THEN TRY_CAST({bare} AS BIGINT) "
        f"ELSE TRY_CAST(trunc(TRY_CAST({bare} AS DOUBLE)) AS BIGINT) END)"
    )


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def _flags(c: str) -> str:
    return ", ".join(f"coalesce(contains(lower({c}), '{k}'), false) AS has_{k}" for k in KEYWORDS)


def _money(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL THEN NULL ELSE '$' || format('{{:,.2f}}', {c}) END)"


# Shared CTE chains

TYPED_BARS = f"""
typed_bars AS (
  SELECT ingest_seq, symbol, date,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low, {_num('close')} AS close,
         {_whole('volume')} AS volume, extraction_timestamp
  FROM raw_bars
)"""

FILLED_BARS = """
filled_bars AS (
  SELECT ingest_seq, symbol, date, open, high, low, close, coalesce(volume, 0) AS volume, extraction_timestamp,
         row_number() OVER () AS rid
  FROM typed_bars WHERE close IS NOT NULL
)"""

INDICATOR_BARS = """
return_bars AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date, ingest_seq, rid), 0) - 1 AS daily_return
  FROM filled_bars
),
indicator_bars AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY date, ingest_seq, rid ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
    avg(close) OVER (PARTITION BY symbol ORDER BY date, ingest_seq, rid ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
    stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date, ingest_seq, rid ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d
  FROM return_bars
)"""

STOCK_PRICES = f"""
stock_prices AS (
  SELECT date, symbol, open, high, low, close, volume, daily_return,
         high - low AS price_range, close - open AS price_change,
         (close - open) / NULLIF(open, 0) * 100 AS price_change_pct,
         ma_7, ma_30, volatility_30d, extraction_timestamp, {AS_OF_TS} AS transformed_at
  FROM indicator_bars
  WHERE close > 0 AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq, rid) = 1
)"""

CRYPTO_PRICES = f"""
crypto_prices AS (
  SELECT timestamp, crypto_id, price_usd, market_cap, volume_24h, change_24h,
         CASE WHEN price_usd > 10000 THEN 'very_high' WHEN price_usd > 1000 THEN 'high'
              WHEN price_usd > 100 THEN 'medium' WHEN price_usd > 0 THEN 'low' END AS price_category,
         {AS_OF_TS} AS transformed_at
  FROM (
    SELECT timestamp, crypto_id, {_num('price_usd')} AS price_usd, {_num('market_cap')} AS market_cap,
           CASE WHEN isnan(volume_24h) THEN NULL ELSE volume_24h END AS volume_24h,
           CASE WHEN isnan(change_24h) THEN NULL ELSE change_24h END AS change_24h
    FROM raw_quotes
  ) WHERE price_usd IS NOT NULL
)"""

MARKET_NEWS = f"""
cleaned_news AS (
  SELECT ingest_seq, symbol, {_strip('title')} AS title, url, source, scraped_at FROM raw_news
),
market_news AS (
  SELECT symbol, title, url, source, CAST(length(title) AS BIGINT) AS title_length, {_flags('title')},
         scraped_at, {AS_OF_TS} AS transformed_at
  FROM cleaned_news WHERE title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, title ORDER BY ingest_seq) = 1
)"""

USER_PORTFOLIO = f"""
user_portfolio AS (
  SELECT holding_id, CAST(user_id AS BIGINT) AS user_id, symbol,
         CAST(quantity AS DOUBLE) AS quantity, CAST(purchase_price AS DOUBLE) AS purchase_price,
         purchase_date, asset_type,
         CAST(quantity AS DOUBLE) * CAST(purchase_price AS DOUBLE) AS cost_basis,
         CAST({AS_OF_DATE} - purchase_date AS BIGINT) AS holding_days,
         created_at, {AS_OF_TS} AS extraction_timestamp, {AS_OF_TS} AS transformed_at
  FROM holdings
)"""

STOCK_CHAIN = ",".join([TYPED_BARS, FILLED_BARS, INDICATOR_BARS, STOCK_PRICES])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# Stock bars

STOCK_BARS_TRANSFORM_SQL = _with(STOCK_CHAIN) + "\nSELECT * FROM stock_prices"

STOCK_PRICES_INCREMENTAL_UPSERT_SQL = _with(STOCK_CHAIN) + "\nSELECT * EXCLUDE (transformed_at) FROM stock_prices"

STOCK_COERCE_TYPES_SQL = _with(TYPED_BARS) + "\nSELECT * FROM typed_bars"

STOCK_FILL_MISSING_SQL = (
    _with(TYPED_BARS, FILLED_BARS)
    + "\nSELECT ingest_seq, symbol, date, open, high, low, close, volume FROM filled_bars"
)

STOCK_INTRADAY_FEATURES_SQL = (
    _with(TYPED_BARS)
    + """
SELECT ingest_seq, symbol, date, high - low AS price_range, close - open AS price_change,
       (close - open) / NULLIF(open, 0) * 100 AS price_change_pct
FROM typed_bars"""
)

STOCK_VALIDATE_SQL = (
    _with(TYPED_BARS, FILLED_BARS)
    + """
SELECT ingest_seq, symbol, date, open, high, low, close, volume FROM filled_bars
WHERE close > 0 AND volume >= 0"""
)

STOCK_DEDUPE_SQL = (
    _with(TYPED_BARS, FILLED_BARS)
    + """
SELECT symbol, date, ingest_seq, open, high, low, close, volume FROM filled_bars
WHERE close > 0 AND volume >= 0
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1"""
)

STOCK_DAILY_RETURN_SQL = (
    _with(TYPED_BARS, FILLED_BARS, INDICATOR_BARS)
    + "\nSELECT ingest_seq, symbol, date, close, daily_return FROM indicator_bars"
)

STOCK_DAILY_RETURN_ARRIVAL_ORDER_SQL = (
    _with(TYPED_BARS, FILLED_BARS)
    + """
SELECT ingest_seq, symbol, date, close,
       close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ingest_seq, rid), 0) - 1 AS daily_return
FROM filled_bars"""
)

STOCK_MOVING_AVERAGES_SQL = (
    _with(TYPED_BARS, FILLED_BARS, INDICATOR_BARS)
    + "\nSELECT ingest_seq, symbol, date, ma_7, ma_30 FROM indicator_bars"
)

STOCK_VOLATILITY_SQL = (
    _with(TYPED_BARS, FILLED_BARS, INDICATOR_BARS)
    + "\nSELECT ingest_seq, symbol, date, volatility_30d FROM indicator_bars"
)

STOCK_HISTORY_SQL = (
    _with(STOCK_CHAIN)
    + """
SELECT date, symbol, close, volume, daily_return, ma_7, ma_30, price_change_pct
FROM stock_prices WHERE date >= DATE '2020-01-01'
ORDER BY date DESC, symbol"""
)

STOCK_HISTORY_LAST_90_DAYS_SQL = (
    _with(STOCK_CHAIN)
    + f"""
SELECT date, symbol, close, daily_return, ma_7, ma_30
FROM stock_prices WHERE date >= {AS_OF_DATE} - INTERVAL 90 DAY
ORDER BY date DESC, symbol"""
)

STOCK_HISTORY_FROM_WAREHOUSE_SQL = (
    _with(STOCK_CHAIN)
    + f"""
SELECT date, symbol, close, volume, daily_return, ma_7, ma_30, price_change_pct
FROM stock_prices WHERE date >= {AS_OF_DATE} - INTERVAL 30 DAY
ORDER BY date DESC, symbol"""
)

STOCK_AVG_PRICE_CHANGE_SQL = (
    _with(STOCK_CHAIN)
    + """
SELECT avg(m) AS avg_change FROM (SELECT symbol, avg(price_change_pct) AS m FROM stock_prices GROUP BY symbol)"""
)

STOCK_TOTAL_VOLUME_SQL = (
    _with(STOCK_CHAIN)
    + """
SELECT CAST(sum(volume) AS BIGINT) AS total_volume, sum(volume) / 1e9 AS total_volume_billions FROM stock_prices"""
)

STOCK_COVERAGE_SQL = (
    _with(STOCK_CHAIN)
    + "\nSELECT count(DISTINCT symbol) AS num_stocks, count(*) AS data_points FROM stock_prices"
)

STOCK_DAILY_VOLUME_SQL = (
    _with(STOCK_CHAIN)
    + "\nSELECT date, symbol, CAST(sum(volume) AS BIGINT) AS volume FROM stock_prices GROUP BY date, symbol"
)

STOCK_RETURN_DISTRIBUTION_SQL = (
    _with(STOCK_CHAIN)
    + """,
stats AS (
  SELECT symbol, count(daily_return) AS n, min(daily_return) AS min,
         quantile_cont(daily_return, [0.25, 0.5, 0.75]) AS q, max(daily_return) AS max
  FROM stock_prices GROUP BY symbol
),
fences AS (
  SELECT symbol, n, min, q[1] AS q1, q[2] AS median, q[3] AS q3, max,
         q[1] - 1.5 * (q[3] - q[1]) AS lo, q[3] + 1.5 * (q[3] - q[1]) AS hi
  FROM stats
)
SELECT f.symbol, f.n, f.min, f.q1, f.median, f.q3, f.max,
       min(p.daily_return) FILTER (WHERE p.daily_return >= f.lo) AS lower_whisker,
       max(p.daily_return) FILTER (WHERE p.daily_return <= f.hi) AS upper_whisker,
       count(p.daily_return) FILTER (WHERE p.daily_return < f.lo OR p.daily_return > f.hi) AS outliers
FROM fences f LEFT JOIN stock_prices p ON p.symbol = f.symbol AND p.daily_return IS NOT NULL
GROUP BY ALL"""
)

STOCK_PRICE_SERIES_SQL = (
    _with(STOCK_CHAIN)
    + """
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos, date, close, ma_7, ma_30
FROM stock_prices ORDER BY symbol, pos"""
)

# Crypto quotes

CRYPTO_QUOTES_TRANSFORM_SQL = _with(CRYPTO_PRICES) + "\nSELECT * FROM crypto_prices"

CRYPTO_PRICE_CATEGORY_SQL = f"""
SELECT crypto_id, timestamp, price_usd,
       CASE WHEN price_usd > 10000 THEN 'very_high' WHEN price_usd > 1000 THEN 'high'
            WHEN price_usd > 100 THEN 'medium' WHEN price_usd > 0 THEN 'low' END AS price_category
FROM (SELECT crypto_id, timestamp, {_num('price_usd')} AS price_usd FROM raw_quotes)"""

_LATEST = """
latest AS (
  SELECT crypto_id, max(timestamp) AS timestamp,
    (max({'t': timestamp, 'v': price_usd}) FILTER (WHERE price_usd IS NOT NULL)).v AS price_usd,
    (max({'t': timestamp, 'v': market_cap}) FILTER (WHERE market_cap IS NOT NULL)).v AS market_cap,
    (max({'t': timestamp, 'v': volume_24h}) FILTER (WHERE volume_24h IS NOT NULL)).v AS volume_24h,
    (max({'t': timestamp, 'v': change_24h}) FILTER (WHERE change_24h IS NOT NULL)).v AS change_24h,
    (max({'t': timestamp, 'v': price_category}) FILTER (WHERE price_category IS NOT NULL)).v AS price_category
  FROM crypto_prices GROUP BY crypto_id
)"""

CRYPTO_LATEST_QUOTE_SQL = _with(CRYPTO_PRICES, _LATEST) + "\nSELECT * FROM latest"

CRYPTO_RECENT_QUOTES_SQL = (
    _with(CRYPTO_PRICES)
    + """
SELECT timestamp, crypto_id, price_usd, market_cap, volume_24h, change_24h FROM crypto_prices
ORDER BY timestamp DESC, crypto_id, price_usd, market_cap NULLS FIRST, volume_24h NULLS FIRST,
         change_24h NULLS FIRST
LIMIT 100"""
)

CRYPTO_PRICE_SERIES_SQL = (
    _with(CRYPTO_PRICES)
    + """
SELECT crypto_id, row_number() OVER (PARTITION BY crypto_id ORDER BY timestamp, price_usd) AS pos,
       timestamp, price_usd
FROM crypto_prices ORDER BY crypto_id, pos"""
)

CRYPTO_QUOTE_CARDS_SQL = (
    _with(CRYPTO_PRICES, _LATEST)
    + f"""
SELECT crypto_id, upper(crypto_id) AS name, {_money('price_usd')} AS price_text,
       CASE WHEN change_24h IS NULL THEN NULL ELSE format('{{:.2f}}', change_24h) || '%' END AS change_text,
       change_24h >= 0 AS up
FROM latest"""
)

# Headlines

NEWS_TRANSFORM_SQL = _with(MARKET_NEWS) + "\nSELECT * FROM market_news"

NEWS_CLEAN_TITLE_SQL = f"""
SELECT ingest_seq, symbol, {_strip('title')} AS title, CAST(length({_strip('title')}) AS BIGINT) AS title_length
FROM raw_news"""

NEWS_KEYWORD_FLAGS_SQL = f"SELECT ingest_seq, {_flags('title')} FROM raw_news"

NEWS_SENTIMENT_LABEL_SQL = """
SELECT ingest_seq,
       CASE WHEN contains(lower(title), 'bullish') THEN 'bullish'
            WHEN contains(lower(title), 'bearish') THEN 'bearish' ELSE 'neutral' END AS sentiment
FROM raw_news"""

NEWS_DEDUPE_SQL = (
    _with(MARKET_NEWS.split("market_news AS")[0].rstrip().rstrip(","))
    + """
SELECT symbol, title, ingest_seq, url, source, scraped_at FROM cleaned_news
WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, title ORDER BY ingest_seq) = 1"""
)

NEWS_RECENT_SQL = (
    _with(MARKET_NEWS)
    + """
SELECT symbol, title, url, source, scraped_at,
       strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS scraped_minute, has_bullish, has_bearish
FROM market_news ORDER BY scraped_at DESC, symbol, title LIMIT 20"""
)

_COUNTS = """
counts AS (
  SELECT count(*) FILTER (WHERE has_bullish) AS bullish,
         count(*) FILTER (WHERE has_bearish) AS bearish,
         count(*) - count(*) FILTER (WHERE has_bullish) - count(*) FILTER (WHERE has_bearish) AS neutral,
         count(*) FILTER (WHERE has_bullish AND has_bearish) AS "both"
  FROM market_news
)"""

NEWS_SENTIMENT_COUNTS_SQL = (
    _with(MARKET_NEWS, _COUNTS) + "\nSELECT bullish, bearish, neutral, \"both\", neutral + \"both\" AS true_neutral FROM counts"
)

NEWS_SENTIMENT_DISTRIBUTION_SQL = (
    _with(MARKET_NEWS, _COUNTS)
    + """
SELECT sentiment, count, count / NULLIF(bullish + bearish + neutral, 0) AS share
FROM counts, (VALUES ('Bullish'), ('Bearish'), ('Neutral')) s(sentiment),
     LATERAL (SELECT CASE sentiment WHEN 'Bullish' THEN bullish WHEN 'Bearish' THEN bearish ELSE neutral END AS count)"""
)

# Portfolio

PORTFOLIO_TRANSFORM_SQL = _with(USER_PORTFOLIO) + "\nSELECT * FROM user_portfolio"

PORTFOLIO_COST_BASIS_SQL = """
SELECT holding_id, CAST(quantity AS DOUBLE) AS quantity, CAST(purchase_price AS DOUBLE) AS purchase_price,
       CAST(quantity AS DOUBLE) * CAST(purchase_price AS DOUBLE) AS cost_basis
FROM holdings"""

PORTFOLIO_HOLDING_DAYS_SQL = f"""
SELECT holding_id, purchase_date, CAST({AS_OF_DATE} - purchase_date AS BIGINT) AS holding_days FROM holdings"""

PORTFOLIO_RANKED_SQL = (
    _with(USER_PORTFOLIO)
    + """
SELECT holding_id, symbol, quantity, purchase_price, purchase_date, asset_type, cost_basis, holding_days
FROM user_portfolio ORDER BY cost_basis DESC NULLS LAST, holding_id"""
)

PORTFOLIO_HOLDINGS_TABLE_SQL = (
    _with(USER_PORTFOLIO)
    + f"""
SELECT holding_id, symbol, asset_type, quantity, {_money('purchase_price')} AS purchase_price_text,
       {_money('cost_basis')} AS cost_basis_text, purchase_date, holding_days
FROM user_portfolio ORDER BY cost_basis DESC NULLS LAST, holding_id"""
)

PORTFOLIO_SUMMARY_SQL = (
    _with(USER_PORTFOLIO)
    + """
SELECT user_id, false AS overall, count(*) AS holdings, sum(cost_basis) AS total_cost,
       avg(holding_days) AS avg_holding_days
FROM user_portfolio GROUP BY user_id
UNION ALL
SELECT NULL, true, count(*), sum(cost_basis), avg(holding_days) FROM user_portfolio"""
)


def _allocation(by: str) -> str:
    return (
        _with(USER_PORTFOLIO)
        + f"""
SELECT {by}, sum(cost_basis) AS cost_basis,
       sum(cost_basis) / NULLIF((SELECT sum(cost_basis) FROM user_portfolio), 0) AS share
FROM user_portfolio GROUP BY {by}"""
    )


PORTFOLIO_ALLOCATION_SYMBOL_SQL = _allocation("symbol")
PORTFOLIO_ALLOCATION_TYPE_SQL = _allocation("asset_type")

PORTFOLIO_ALLOCATION_BY_USER_SQL = (
    _with(USER_PORTFOLIO)
    + """
SELECT user_id, symbol, sum(cost_basis) AS cost_basis,
       sum(cost_basis) / NULLIF(sum(sum(cost_basis)) OVER (PARTITION BY user_id), 0) AS share
FROM user_portfolio GROUP BY user_id, symbol"""
)

HOLDINGS_SCAN_SQL = f"""
SELECT holding_id, user_id, symbol, quantity, purchase_price, purchase_date, asset_type, created_at,
       {AS_OF_TS} AS extraction_timestamp
FROM holdings WHERE user_id IN (1)"""

TABLE_ROW_COUNTS_SQL = (
    _with(STOCK_CHAIN, CRYPTO_PRICES, MARKET_NEWS, USER_PORTFOLIO)
    + """
SELECT 'stock_prices' AS table_name, count(*) AS row_count FROM stock_prices
UNION ALL SELECT 'crypto_prices', count(*) FROM crypto_prices
UNION ALL SELECT 'market_news', count(*) FROM market_news
UNION ALL SELECT 'user_portfolio', count(*) FROM user_portfolio"""
)

RUN_SUMMARY_SQL = (
    _with(STOCK_CHAIN, CRYPTO_PRICES, MARKET_NEWS, USER_PORTFOLIO)
    + """
SELECT (SELECT count(*) FROM raw_bars) AS stock_records,
       (SELECT count(*) FROM raw_quotes) AS crypto_records,
       (SELECT count(*) FROM raw_news) AS news_records,
       (SELECT count(*) FROM holdings) AS portfolio_records,
       coalesce((SELECT string_agg(symbol, ', ' ORDER BY symbol COLLATE "binary")
                 FROM (SELECT DISTINCT symbol FROM raw_bars WHERE symbol IS NOT NULL)), 'N/A') AS stock_symbols,
       (SELECT count(*) FROM stock_prices) + (SELECT count(*) FROM crypto_prices)
         + (SELECT count(*) FROM market_news) + (SELECT count(*) FROM user_portfolio) AS total_loaded"""
)

STOCK_PRICES_KEYED_APPEND_SQL = (
    _with(STOCK_CHAIN)
    + "\nSELECT date, symbol, close, volume, daily_return, ma_7, ma_30, volatility_30d FROM stock_prices"
)

STOCK_PRICES_STREAM_UPSERT_SQL = STOCK_PRICES_KEYED_APPEND_SQL

MARKET_NEWS_KEYED_APPEND_SQL = (
    _with(MARKET_NEWS) + "\nSELECT symbol, title, url, source, title_length, scraped_at FROM market_news"
)

NEWS_STREAM_DEDUPE_SQL = (
    _with(MARKET_NEWS)
    + "\nSELECT symbol, title, title_length, has_bullish, has_bearish, source, scraped_at FROM market_news"
)

CRYPTO_LATEST_QUOTE_STREAM_SQL = CRYPTO_LATEST_QUOTE_SQL

CRYPTO_PRICES_STREAM_LOAD_SQL = _with(CRYPTO_PRICES) + "\nSELECT * EXCLUDE (transformed_at) FROM crypto_prices"

CRYPTO_PRICES_APPEND_SQL = _with(CRYPTO_PRICES) + "\nSELECT count(*) AS records_loaded FROM crypto_prices"

BARS_CSV_STAGE_ROUNDTRIP_SQL = "SELECT * FROM raw_bars"

NEWS_CSV_STAGE_ROUNDTRIP_SQL = "SELECT * FROM raw_news"

PORTFOLIO_SNAPSHOT_REPLACE_SQL = (
    _with(USER_PORTFOLIO)
    + """
SELECT holding_id, user_id, symbol, cost_basis, holding_days FROM user_portfolio
WHERE user_id IS NOT NULL AND symbol IS NOT NULL AND quantity IS NOT NULL AND purchase_price IS NOT NULL"""
)

STOCK_NEWS_BACKFILL_SQL = (
    _with(STOCK_CHAIN, MARKET_NEWS)
    + """
SELECT 'stock_prices' AS table_name, count(*) AS records_loaded FROM stock_prices
UNION ALL SELECT 'market_news', count(*) FROM market_news"""
)

DAILY_TRANSFORM_LOAD_SQL = (
    _with(STOCK_CHAIN, CRYPTO_PRICES, MARKET_NEWS, USER_PORTFOLIO)
    + """
SELECT 'stock_prices' AS table_name, (SELECT count(*) FROM raw_bars) AS records_extracted,
       (SELECT count(*) FROM stock_prices) AS records_loaded
UNION ALL SELECT 'crypto_prices', (SELECT count(*) FROM raw_quotes), (SELECT count(*) FROM crypto_prices)
UNION ALL SELECT 'market_news', (SELECT count(*) FROM raw_news), (SELECT count(*) FROM market_news)
UNION ALL SELECT 'user_portfolio', (SELECT count(*) FROM holdings),
       (SELECT count(*) FROM user_portfolio WHERE user_id IS NOT NULL AND symbol IS NOT NULL
          AND quantity IS NOT NULL AND purchase_price IS NOT NULL)"""
)

STOCK_BODY_ERRORS_SQL = """
SELECT payload_id, symbol,
       CASE WHEN json_exists(body, '$."Note"') THEN json_extract_string(body, '$."Note"')
            WHEN json_exists(body, '$."Error Message"') THEN json_extract_string(body, '$."Error Message"')
            ELSE 'Unknown error' END AS reason,
       fetched_at
FROM bar_bodies
WHERE body IS NOT NULL AND json_valid(body)
  AND NOT json_exists(body, '$."Time Series (Daily)"')"""


STOCK_MISSING_RANGES_SQL = (
    _with(STOCK_CHAIN)
    + """, days AS (SELECT DISTINCT date FROM stock_prices),
spans AS (SELECT symbol, min(date) AS a, max(date) AS b FROM stock_prices GROUP BY symbol),
marked AS (
  SELECT s.symbol, d.date, p.date IS NULL AS gap,
         count(p.date) OVER (PARTITION BY s.symbol ORDER BY d.date) AS run
  FROM spans s JOIN days d ON d.date BETWEEN s.a AND s.b
  LEFT JOIN stock_prices p ON p.symbol = s.symbol AND p.date = d.date
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM marked WHERE gap GROUP BY symbol, run"""
)

STOCK_BAR_REVISIONS_SQL = (
    _with(TYPED_BARS, FILLED_BARS)
    + """
SELECT symbol, date, arg_min(close, ingest_seq) AS stored_close, arg_max(close, ingest_seq) AS latest_close,
       count(DISTINCT close) AS closes, arg_max(extraction_timestamp, ingest_seq) AS latest_fetch,
       (arg_max(close, ingest_seq) - arg_min(close, ingest_seq)) / arg_min(close, ingest_seq) * 100 AS change_pct
FROM filled_bars WHERE close > 0 AND volume >= 0
GROUP BY symbol, date HAVING count(DISTINCT close) > 1"""
)

PORTFOLIO_MARKET_VALUE_SQL = (
    _with(STOCK_CHAIN, CRYPTO_PRICES, USER_PORTFOLIO)
    + f""", latest AS (
  SELECT 'stock' AS kind, symbol AS name, close AS price, date AS price_date FROM stock_prices
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
  UNION ALL
  SELECT 'crypto', crypto_id, price_usd, CAST(timestamp AS DATE) FROM crypto_prices
  QUALIFY row_number() OVER (PARTITION BY crypto_id ORDER BY timestamp DESC, price_usd DESC) = 1
)
SELECT holding_id, user_id, symbol, asset_type, quantity, cost_basis, price, price_date,
       quantity * price AS market_value, quantity * price - cost_basis AS gain,
       (quantity * price - cost_basis) / nullif(cost_basis, 0) * 100 AS gain_pct
FROM user_portfolio LEFT JOIN latest ON kind = lower({_strip('asset_type')})
  AND name = CASE kind WHEN 'stock' THEN upper({_strip('symbol')}) ELSE lower({_strip('symbol')}) END"""
)

PORTFOLIO_MONTHLY_VALUE_SQL = (
    _with(STOCK_CHAIN, CRYPTO_PRICES, USER_PORTFOLIO)
    + f""", prices AS (
  SELECT 'stock' AS kind, symbol AS name, date AS day, close AS price FROM stock_prices
  UNION ALL
  SELECT 'crypto', crypto_id, CAST(timestamp AS DATE), arg_max(price_usd, (timestamp, price_usd))
  FROM crypto_prices GROUP BY crypto_id, CAST(timestamp AS DATE)
),
held AS (
  SELECT *, lower({_strip('asset_type')}) AS kind,
         CASE lower({_strip('asset_type')}) WHEN 'stock' THEN upper({_strip('symbol')}) ELSE lower({_strip('symbol')}) END AS name
  FROM user_portfolio
  JOIN (SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m))
    ON purchase_date <= month_end
),
valued AS (
  SELECT held.*, CASE WHEN cost_basis IS NOT NULL THEN price END AS price
  FROM held ASOF LEFT JOIN prices ON held.kind = prices.kind AND held.name = prices.name AND held.month_end >= prices.day
)
SELECT user_id, month_end, count(*) AS lots, count(price) AS priced_lots,
       sum(CASE WHEN price IS NOT NULL THEN cost_basis END) AS cost_basis, sum(quantity * price) AS market_value
FROM valued GROUP BY user_id, month_end"""
)

NEWS_KEYWORD_RETURNS_SQL = (
    _with(STOCK_CHAIN, MARKET_NEWS)
    + """, reactions AS (
  SELECT n.*, CASE WHEN p.date <= CAST(n.scraped_at AS DATE) + 7 THEN p.daily_return END AS r
  FROM (SELECT *, CAST(scraped_at AS DATE) + 1 AS next_day FROM market_news) n
  LEFT JOIN LATERAL (
    SELECT date, daily_return FROM stock_prices s
    WHERE s.symbol = n.symbol AND s.date >= n.next_day ORDER BY date LIMIT 1
  ) p ON true
)
"""
    + " UNION ALL ".join(
        f"SELECT '{k}' AS keyword, count(*) AS headlines, count(r) AS reactions, avg(r) AS mean_return, "
        f"avg(CASE WHEN r > 0 THEN 1.0 WHEN r IS NOT NULL THEN 0.0 END) AS up_share FROM reactions WHERE {flag}"
        for k, flag in [*((k, f"has_{k}") for k in KEYWORDS), ("any", "true")]
    )
)

MOVING_AVERAGE_BACKTEST_SQL = (
    _with(STOCK_CHAIN)
    + """, signals AS (
  SELECT *, lag(close) OVER w AS before, coalesce(lag(ma_7 > ma_30 * (1 + 1e-9)) OVER w, false) AS held
  FROM stock_prices WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
runs AS (SELECT *, held AND NOT lag(held) OVER (PARTITION BY symbol ORDER BY date) AS bought FROM signals)
SELECT symbol, count(*) AS bars, count(*) FILTER (held) AS bars_held, count(*) FILTER (bought) AS trades,
       coalesce(product(close / before) FILTER (held), 1) - 1 AS strategy_return,
       arg_max(close, date) / arg_min(close, date) - 1 AS hold_return
FROM runs GROUP BY symbol"""
)

PORTFOLIO_NEWS_DIGEST_SQL = (
    _with(MARKET_NEWS)
    + f""", held AS (
  SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, upper({_strip('symbol')}) AS symbol
  FROM holdings WHERE user_id IS NOT NULL AND lower({_strip('asset_type')}) = 'stock'
)
SELECT user_id, CAST(row_number() OVER newest AS INT) AS position, symbol, title, url, source, scraped_at,
       CASE WHEN has_bullish THEN 'bullish' WHEN has_bearish THEN 'bearish' ELSE 'neutral' END AS sentiment
FROM held JOIN market_news USING (symbol)
WINDOW newest AS (PARTITION BY user_id ORDER BY scraped_at DESC NULLS LAST, symbol, title)
QUALIFY position <= 20"""
)


# Queries whose row order is part of the result.
ORDERED = frozenset(
    {
        "stock_history",
        "stock_history_last_90_days",
        "stock_history_from_warehouse",
        "stock_price_series",
        "crypto_recent_quotes",
        "crypto_price_series",
        "news_recent",
        "portfolio_ranked",
        "portfolio_holdings_table",
    }
)

EXPECTED_SQL: dict[str, str] = {
    name.removesuffix("_SQL").lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
