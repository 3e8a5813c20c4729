"""The named query catalogue: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Queries over stored
tables (stock_prices, crypto_prices, market_news, user_portfolio) build them from
the landed tables with the same transforms the daily job uses, at the default
run time, so every figure is reproducible from the inputs alone.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline import streaming
from ledgerline.operators import crypto, news, portfolio, stocks
from ledgerline.plans import jobs
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import new_run_folder
from ledgerline.sources import headlines, staging
from ledgerline.sources import holdings as holdings_source
from ledgerline.sources.tables import read_landed


def prepare(spark: SparkSession) -> None:
    """Pin the session to UTC: stored days and formatted times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_landed(spark, data_dir, name)


def stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.transform_bars(_read(spark, data_dir, "raw_bars"))


def crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.transform_quotes(_read(spark, data_dir, "raw_quotes"))


def market_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.transform_news(_read(spark, data_dir, "raw_news"))


def user_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.transform_portfolio(_read(spark, data_dir, "holdings"))


# Stock bars


def stock_bars_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bars to stored stock_prices rows."""
    return stock_prices(spark, data_dir)


def stock_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.coerce_bars(_read(spark, data_dir, "raw_bars"))


def stock_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = stocks.coerce_bars(_read(spark, data_dir, "raw_bars"))
    return stocks.fill_missing(typed).drop("extraction_timestamp")


def stock_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = stocks.coerce_bars(_read(spark, data_dir, "raw_bars"))
    return stocks.intraday_features(typed).select(
        "ingest_seq", "symbol", "date", "price_range", "price_change", "price_change_pct"
    )


def stock_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = stocks.fill_missing(stocks.coerce_bars(_read(spark, data_dir, "raw_bars")))
    return stocks.validate(filled).drop("extraction_timestamp")


def stock_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = stocks.fill_missing(stocks.coerce_bars(_read(spark, data_dir, "raw_bars")))
    valid = stocks.validate(filled).drop("extraction_timestamp")
    return stocks.dedupe_bars(valid).select(
        "symbol", "date", "ingest_seq", "open", "high", "low", "close", "volume"
    )


def _indicators(spark: SparkSession, data_dir: str, order: str = "date") -> DataFrame:
    filled = stocks.fill_missing(stocks.coerce_bars(_read(spark, data_dir, "raw_bars")))
    return stocks.with_indicators(filled, order)


def stock_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicators(spark, data_dir).select("ingest_seq", "symbol", "date", "close", "daily_return")


def stock_daily_return_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicators(spark, data_dir, "arrival").select(
        "ingest_seq", "symbol", "date", "close", "daily_return"
    )


def stock_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicators(spark, data_dir).select("ingest_seq", "symbol", "date", "ma_7", "ma_30")


def stock_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicators(spark, data_dir).select("ingest_seq", "symbol", "date", "volatility_30d")


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol since the 'All Time' floor, newest first."""
    return stocks.history(stock_prices(spark, data_dir))


def stock_history_last_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, return and both averages of every symbol over the 90 days before the run."""
    since = stocks.lookback_cutoff("Last 90 Days")
    return stocks.history(
        stocks.transform_recent_bars(_read(spark, data_dir, "raw_bars"), since),
        range_name="Last 90 Days",
        columns=("date", "symbol", "close", "daily_return", "ma_7", "ma_30"),
    )


def stock_avg_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.avg_price_change(stocks.stored_bars(_read(spark, data_dir, "raw_bars"), "price_change_pct"))


def stock_total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.total_volume(stocks.stored_bars(_read(spark, data_dir, "raw_bars"), "volume"))


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.coverage(stocks.stored_bars(_read(spark, data_dir, "raw_bars")))


def stock_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.daily_volume(stocks.stored_bars(_read(spark, data_dir, "raw_bars"), "volume"))


def stock_return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.return_distribution(stock_prices(spark, data_dir))


def stock_return_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.return_quartiles_approx(stock_prices(spark, data_dir))


def stock_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.price_series(stock_prices(spark, data_dir))


# Crypto quotes


def crypto_quotes_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto_prices(spark, data_dir)


def crypto_price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.categorize_quotes(_read(spark, data_dir, "raw_quotes"))


def crypto_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.latest_quote(crypto_prices(spark, data_dir))


def crypto_recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.recent_quotes(crypto_prices(spark, data_dir))


def crypto_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.price_series(crypto_prices(spark, data_dir))


def crypto_quote_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.quote_cards(crypto.latest_quote(crypto_prices(spark, data_dir)))


# Headlines


def news_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_news(spark, data_dir)


def news_clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "raw_news").select("ingest_seq", "symbol", "title")
    return news.clean_title(raw)


def news_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "raw_news").select("ingest_seq", "title")
    return news.with_flags(raw).drop("title")


def news_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "raw_news").select("ingest_seq", "title")
    return news.sentiment_label(raw).select("ingest_seq", "sentiment")


def news_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "raw_news")
    cleaned = news.clean_title(raw).drop("title_length")
    return news.first_per_title(cleaned).select("symbol", "title", "ingest_seq", "url", "source", "scraped_at")


def news_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.recent(market_news(spark, data_dir))


def news_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.sentiment_counts(market_news(spark, data_dir))


def news_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.sentiment_distribution(news.sentiment_counts(market_news(spark, data_dir)))


# Portfolio


def portfolio_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_portfolio(spark, data_dir)


def portfolio_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = _read(spark, data_dir, "holdings")
    return portfolio.cost_basis(lots).select("holding_id", "quantity", "purchase_price", "cost_basis")


def portfolio_holding_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = _read(spark, data_dir, "holdings")
    return portfolio.holding_days(lots).select("holding_id", "purchase_date", "holding_days")


def portfolio_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.ranked(user_portfolio(spark, data_dir))


def portfolio_holdings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.holdings_table(user_portfolio(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.summary(user_portfolio(spark, data_dir))


def portfolio_allocation_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.allocation(user_portfolio(spark, data_dir), "symbol")


def portfolio_allocation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.allocation(user_portfolio(spark, data_dir), "asset_type")


def portfolio_allocation_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.allocation_by_user(user_portfolio(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stored table as the transforms produce it."""
    parts = [
        ("stock_prices", stocks.stored_bars(_read(spark, data_dir, "raw_bars"))),
        ("crypto_prices", crypto_prices(spark, data_dir)),
        ("market_news", market_news(spark, data_dir)),
        ("user_portfolio", user_portfolio(spark, data_dir)),
    ]
    counted = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in parts
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


# Landed bodies


# Landed news pages


def site_a_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines.headlines(_read(spark, data_dir, "news_pages"), sites=("site_a",))


def site_b_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines.headlines(_read(spark, data_dir, "news_pages"), sites=("site_b",))


def site_c_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines.headlines(_read(spark, data_dir, "news_pages"), sites=("site_c",))


def news_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    found = headlines.headlines(_read(spark, data_dir, "news_pages"))
    return headlines.with_site_fallback(found)


# Warehouse loads and composed jobs. Each run writes into a new folder under the
# session's shared checkpoint directory and returns what the job reports.


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label))


def warehouse_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, load the bars, and create them again: stored rows must stay."""
    bars = stock_prices(spark, data_dir)
    wh = _warehouse(spark, "create-tables")
    wh.create_tables()
    wh.append("stock_prices", bars)
    return wh.create_tables().join(wh.row_counts(), "table_name")


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one daily run, then answer a parameterised question over the stored tables."""
    wh = _warehouse(spark, "warehouse-sql")
    jobs.daily_transform_load(
        wh,
        _read(spark, data_dir, "raw_bars"),
        _read(spark, data_dir, "raw_quotes"),
        _read(spark, data_dir, "raw_news"),
        _read(spark, data_dir, "holdings"),
    )
    return wh.sql(
        "SELECT symbol, count(*) AS bars, max(date) AS last_date, avg(close) AS avg_close "
        "FROM stock_prices WHERE date >= :since GROUP BY symbol ORDER BY symbol",
        {"since": stocks.ALL_TIME_FLOOR},
    )


def stock_prices_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "stock-append")
    wh.create_tables()
    raw = _read(spark, data_dir, "raw_bars")
    for _ in range(2):
        wh.append_keyed("stock_prices", stocks.transform_bars(raw), days=raw)
    return wh.read("stock_prices").select(
        "date", "symbol", "close", "volume", "daily_return", "ma_7", "ma_30", "volatility_30d"
    )


def market_news_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "news-append")
    wh.create_tables()
    rows = market_news(spark, data_dir)
    wh.append_keyed("market_news", rows)
    wh.append_keyed("market_news", rows)
    return wh.read("market_news").select("symbol", "title", "url", "source", "title_length", "scraped_at")


def crypto_prices_append(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "crypto-append")
    wh.create_tables()
    loaded = wh.append_run("crypto_prices", crypto_prices(spark, data_dir), "crypto-append")
    return spark.createDataFrame([(loaded,)], "records_loaded bigint")


def portfolio_snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "portfolio-replace")
    wh.create_tables()
    lots = user_portfolio(spark, data_dir)
    for _ in range(2):
        wh.replace("user_portfolio", lots, jobs.rejects_folder(wh, "user_portfolio", "snapshot"))
    wh.replace("user_portfolio", lots.limit(0))
    return wh.read("user_portfolio").select("holding_id", "user_id", "symbol", "cost_basis", "holding_days")


def daily_transform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "daily-transform-load")
    return jobs.daily_transform_load(
        wh,
        _read(spark, data_dir, "raw_bars"),
        _read(spark, data_dir, "raw_quotes"),
        _read(spark, data_dir, "raw_news"),
        _read(spark, data_dir, "holdings"),
        run_id="daily",
    )


def daily_run_publish(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Rows that readers find in each table after a run, after one that stops half-way, and after its rerun.

    The first run gets what had arrived before ``cutoff``. The second one gets the rest and all
    holdings, which at first cannot be read, so that it stops with three of its tables written.
    """
    wh = _warehouse(spark, "daily-publish")
    reader = Warehouse(spark, wh.root)
    arrived = {"raw_bars": "extraction_timestamp", "raw_quotes": "timestamp", "raw_news": "scraped_at", "holdings": "created_at"}
    feeds = {name: _read(spark, data_dir, name) for name in arrived}
    early = F.lit(f"{cutoff}+00:00").cast("timestamp")
    before = {name: df.where(F.col(arrived[name]) < early) for name, df in feeds.items()}
    after = {name: df.where(F.col(arrived[name]) >= early) for name, df in feeds.items()} | {"holdings": feeds["holdings"]}
    unreadable = feeds["holdings"].withColumn("user_id", F.raise_error(F.lit("holdings cannot be read")).cast("bigint"))
    counts = []

    def look(phase: str) -> None:
        tables = reader.row_counts().where(F.col("table_name").isin(*jobs.TABLE_ORDER)).collect()
        counts.extend((phase, r["table_name"], r["row_count"]) for r in tables)

    jobs.daily_transform_load(wh, *before.values(), run_id="run 1")
    look("run 1")
    try:
        jobs.daily_transform_load(wh, *(after | {"holdings": unreadable}).values(), run_id="run 2")
    except PySparkException:
        look("run 2 stopped")
    jobs.daily_transform_load(wh, *after.values(), run_id="run 2")
    look("run 2 complete")
    return spark.createDataFrame(counts, "phase string, table_name string, row_count bigint")


def daily_market_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "daily-market-etl")
    return jobs.daily_market_etl(
        wh,
        _read(spark, data_dir, "bar_bodies"),
        _read(spark, data_dir, "quote_bodies"),
        _read(spark, data_dir, "news_pages"),
        _read(spark, data_dir, "holdings"),
        run_id="daily",
    )


def stock_news_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "backfill")
    return jobs.stock_news_backfill(wh, _read(spark, data_dir, "raw_bars"), _read(spark, data_dir, "raw_news"))


def news_pages_to_market_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines from landed pages, cleaned, flagged, de-duplicated and appended to market_news."""
    wh = _warehouse(spark, "news-pages")
    wh.create_tables()
    staged = headlines.staged_headlines(_read(spark, data_dir, "news_pages"))
    wh.append_keyed("market_news", news.transform_news(staged))
    return wh.read("market_news")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = jobs.run_summary(
        spark,
        _read(spark, data_dir, "raw_bars"),
        _read(spark, data_dir, "raw_quotes"),
        _read(spark, data_dir, "raw_news"),
        _read(spark, data_dir, "holdings"),
    )
    return summary.frame


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure one run's counts and append its pipeline_metrics row."""
    wh = _warehouse(spark, "run-metrics")
    summary = jobs.run_summary(
        spark,
        _read(spark, data_dir, "raw_bars"),
        _read(spark, data_dir, "raw_quotes"),
        _read(spark, data_dir, "raw_news"),
        _read(spark, data_dir, "holdings"),
    )
    r = summary.frame.first()
    extracted = r["stock_records"] + r["crypto_records"] + r["news_records"] + r["portfolio_records"]
    jobs.log_metrics(wh, "metrics-run", None, extracted, r["total_loaded"], r["total_loaded"], summary.elapsed_seconds)
    return wh.read("pipeline_metrics")


def holdings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings_source.select_lots(_read(spark, data_dir, "holdings"), user_ids=(1,))


def bars_csv_stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "raw_bars")
    return staging.roundtrip(spark, raw, f"{new_run_folder(spark, 'bars-csv')}/raw_bars")


def news_csv_stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _read(spark, data_dir, "raw_news")
    return staging.roundtrip(spark, raw, f"{new_run_folder(spark, 'news-csv')}/raw_news")


# Streams. Each job consumes the landed table as a file stream to its end, is
# then started again from its checkpoint (which must find nothing new), and the
# sink's contents are returned.


def stock_history_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's 30-day price history served from a loaded stock_prices table.

    Bars are first loaded the way the daily job does; the read then prunes day
    partitions and columns at the scan, as a dashboard over the warehouse would.
    """
    wh = _warehouse(spark, "history-read")
    wh.create_tables()
    wh.append_keyed("stock_prices", stock_prices(spark, data_dir))
    return stocks.history(wh.read("stock_prices"), range_name="Last 30 Days")


# Figures across feeds, and upkeep of the stored history


def _stored_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.stored_bars(_read(spark, data_dir, "raw_bars"), "close")


def stock_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that a backfill should fetch again, as ranges per symbol."""
    return stocks.missing_ranges(_stored_closes(spark, data_dir))


def stock_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars whose close the feed has changed since."""
    filled = stocks.fill_missing(stocks.coerce_bars(_read(spark, data_dir, "raw_bars")))
    return stocks.revisions(stocks.validate(filled))


def portfolio_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lot at the latest stored price."""
    return portfolio.market_value(
        user_portfolio(spark, data_dir), _stored_closes(spark, data_dir), crypto_prices(spark, data_dir)
    )


def portfolio_monthly_value(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """What every user's lots cost and were worth at the end of each month."""
    return portfolio.monthly_value(
        user_portfolio(spark, data_dir), _stored_closes(spark, data_dir), crypto_prices(spark, data_dir), as_of
    )


def news_keyword_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next trading day's return after headlines with each market keyword."""
    return news.keyword_returns(market_news(spark, data_dir), stock_prices(spark, data_dir))


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's return when held by the signal of its moving averages, and when always held."""
    return stocks.moving_average_backtest(stock_prices(spark, data_dir))


def portfolio_news_digest(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The newest headlines about the stocks that each user holds."""
    return portfolio.news_digest(user_portfolio(spark, data_dir), market_news(spark, data_dir), limit)
