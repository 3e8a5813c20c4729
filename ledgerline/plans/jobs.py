"""Composed jobs: the daily run, the manual backfill and the run bookkeeping.

``daily_transform_load`` takes staged rows (bars, quotes, headlines, holdings),
``daily_market_etl`` starts one step earlier, from landed JSON bodies, HTML
pages and holdings. Both write the four warehouse tables plus one
pipeline_metrics row. All five become visible together at the end of the run, or
not at all. Both are safe to run again with the same run id: stock_prices and
market_news appends skip keys already stored, crypto_prices and pipeline_metrics
rows are replaced per run, and user_portfolio is a snapshot. Rows written are counted by observations on the writes themselves.
Rejected inputs go to a new folder per attempt under ``<root>/_rejects``.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import crypto, news, portfolio, stocks
from ledgerline.plans.warehouse import Warehouse, path_exists, run_folder_name
from ledgerline.session import as_of_value, new_run_folder
from ledgerline.sources import headlines, payloads

log = logging.getLogger(__name__)

TABLE_ORDER = ("stock_prices", "crypto_prices", "market_news", "user_portfolio")


class EmptyFeedError(RuntimeError):
    """A feed the daily run cannot do without (stocks or crypto) has no rows."""


def _count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def staged(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table in the shared scratch folder, so that they are computed only once."""
    path = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rejects_folder(warehouse: Warehouse, feed: str, run_id: str) -> str:
    """A new folder for one attempt's rejected rows of ``feed``."""
    run = run_folder_name(warehouse.spark, run_id)
    return f"{warehouse.root}/_rejects/{feed}/run={run}/attempt={uuid.uuid4().hex[:12]}"


def first_attempt(warehouse: Warehouse, run_id: str) -> bool:
    """Whether run ``run_id`` starts for the first time; notes that it has started."""
    path = f"{warehouse.root}/_runs/run={run_folder_name(warehouse.spark, run_id)}"
    if path_exists(warehouse.spark, path):
        return False
    warehouse.spark.range(1).write.parquet(path)
    return True


def load_tables(
    warehouse: Warehouse,
    transformed: dict[str, DataFrame],
    extracted: dict[str, int],
    run_id: str,
    as_of: dt.datetime | str | None,
    started: float,
) -> DataFrame:
    """Write the transformed datasets and the run's metrics row; returns rows read and written per table.

    Readers see them all from the moment the run is complete. Each dataset is computed once, into
    a staged table that is counted and loaded from. The metrics row counts what the run stored
    over all its attempts that count, so a run that was stopped and run again leaves the row that
    one complete run would.
    """
    warehouse.create_tables()
    first = first_attempt(warehouse, run_id)
    with warehouse.publishing(run_id):
        loaded, yielded = dict.fromkeys(TABLE_ORDER, 0), 0
        for table, rows in transformed.items():
            rows = staged(rows, table)
            yielded += _count(rows)
            if table == "user_portfolio":
                loaded[table] = warehouse.replace(table, rows, rejects_folder(warehouse, table, run_id))
            elif table in schemas.KEYS:
                loaded[table] = warehouse.append_keyed(table, rows, run_id, days=rows)
            else:
                loaded[table] = warehouse.append_run(table, rows, run_id)
        stored = dict(loaded)
        if not first:
            stored |= {t: warehouse.run_rows(t, run_id) for t in transformed if t in schemas.KEYS}
        log_metrics(
            warehouse,
            run_id,
            as_of,
            sum(extracted.values()),
            yielded,
            sum(stored.values()),
            time.monotonic() - started,
        )
    return warehouse.spark.createDataFrame(
        [(t, extracted.get(t, 0), loaded[t]) for t in TABLE_ORDER],
        "table_name string, records_extracted bigint, records_loaded bigint",
    )


def log_metrics(
    warehouse: Warehouse,
    run_id: str,
    as_of: dt.datetime | str | None,
    extracted: int,
    transformed: int,
    loaded: int,
    seconds: float,
    errors: int = 0,
    error_message: str | None = None,
) -> DataFrame:
    """Append (or, for a re-run, replace) the run's pipeline_metrics row; returns it."""
    spark = warehouse.spark
    status = "SUCCESS" if errors == 0 else "PARTIAL"
    row = spark.createDataFrame(
        [(run_id, "all_tables", extracted, transformed, loaded, errors, float(seconds), status, error_message)],
        "pipeline_run_id string, table_name string, records_extracted bigint, records_transformed bigint, "
        "records_loaded bigint, errors bigint, execution_time_seconds double, status string, "
        "error_message string",
    ).withColumn("run_timestamp", F.lit(as_of_value(as_of).replace(tzinfo=dt.timezone.utc)).cast("timestamp"))
    warehouse.create_tables()
    warehouse.append_run("pipeline_metrics", row, run_id)
    return row.select(*schemas.PIPELINE_METRICS.fieldNames())


def daily_transform_load(
    warehouse: Warehouse,
    raw_bars: DataFrame,
    raw_quotes: DataFrame,
    raw_news: DataFrame | None,
    holdings: DataFrame | None,
    as_of: dt.datetime | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Transform staged feeds and load the four tables plus one metrics row.

    Fails before writing anything when the bars or quotes are empty; missing or
    empty headlines and holdings are allowed. Returns one row per table with the
    input rows and the rows written.
    """
    started = time.monotonic()
    run_id = run_id or uuid.uuid4().hex
    if raw_bars.isEmpty():
        raise EmptyFeedError("no stock bars staged")
    if raw_quotes.isEmpty():
        raise EmptyFeedError("no crypto quotes staged")
    inputs = {
        "stock_prices": raw_bars,
        "crypto_prices": raw_quotes,
        "market_news": raw_news,
        "user_portfolio": holdings,
    }
    extracted = {t: (_count(df) if df is not None else 0) for t, df in inputs.items()}
    if raw_news is not None:
        news.rejected_headlines(raw_news).write.parquet(rejects_folder(warehouse, "raw_news", run_id))
    transformed = {
        "stock_prices": stocks.transform_bars(raw_bars, as_of),
        "crypto_prices": crypto.transform_quotes(raw_quotes, as_of),
    }
    if raw_news is not None:
        transformed["market_news"] = news.transform_news(raw_news, as_of)
    if holdings is not None:
        transformed["user_portfolio"] = portfolio.transform_portfolio(holdings, as_of)
    return load_tables(warehouse, transformed, extracted, run_id, as_of, started)


def typed_bars_from_bodies(bar_bodies: DataFrame) -> DataFrame:
    """Bars flattened from landed bodies, with an arrival order from payload and position."""
    rows = payloads.bar_rows(bar_bodies)
    seq = F.col("payload_id") * F.lit(1_000_000) + F.col("pos")
    return rows.select(
        seq.alias("ingest_seq"),
        "symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "extraction_timestamp",
    )


def daily_market_etl(
    warehouse: Warehouse,
    bar_bodies: DataFrame,
    quote_bodies: DataFrame,
    news_pages: DataFrame | None,
    holdings: DataFrame | None,
    as_of: dt.datetime | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The whole daily run from landed bodies, pages and holdings.

    Bodies that cannot be parsed are written to ``_rejects`` under the warehouse
    root and never fail the run; an empty stock or crypto extraction does.
    """
    started = time.monotonic()
    run_id = run_id or uuid.uuid4().hex
    bars = staged(typed_bars_from_bodies(bar_bodies), "parsed-bars")
    quotes = staged(payloads.quote_rows(quote_bodies).drop("payload_id"), "parsed-quotes")
    extracted = {"stock_prices": _count(bars), "crypto_prices": _count(quotes)}
    if not extracted["stock_prices"]:
        raise EmptyFeedError("no stock bars extracted")
    if not extracted["crypto_prices"]:
        raise EmptyFeedError("no crypto quotes extracted")
    payloads.bar_rejects(bar_bodies).write.parquet(rejects_folder(warehouse, "bar_bodies", run_id))
    payloads.quote_rejects(quote_bodies).write.parquet(rejects_folder(warehouse, "quote_bodies", run_id))
    transformed = {
        "stock_prices": stocks.transform_typed_bars(bars, as_of),
        "crypto_prices": crypto.transform_typed_quotes(quotes, as_of),
    }
    if news_pages is not None:
        found = staged(headlines.staged_headlines(news_pages), "parsed-headlines")
        extracted["market_news"] = _count(found)
        transformed["market_news"] = news.transform_news(found, as_of)
    if holdings is not None:
        extracted["user_portfolio"] = _count(holdings)
        transformed["user_portfolio"] = portfolio.transform_portfolio(holdings, as_of)
    return load_tables(warehouse, transformed, extracted, run_id, as_of, started)


def stock_news_backfill(
    warehouse: Warehouse,
    raw_bars: DataFrame | None,
    raw_news: DataFrame | None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Load bars and headlines of every symbol; no metrics row. Either feed may be empty.

    Headlines without a title are written to a rejects folder, not stored.
    """
    warehouse.create_tables()
    rows = []
    if raw_bars is not None:
        bars = stocks.transform_bars(raw_bars, as_of)
        rows.append(("stock_prices", warehouse.append_keyed("stock_prices", bars, days=raw_bars)))
    if raw_news is not None:
        news.rejected_headlines(raw_news).write.parquet(rejects_folder(warehouse, "raw_news", "backfill"))
        rows.append(("market_news", warehouse.append_keyed("market_news", news.transform_news(raw_news, as_of))))
    return warehouse.spark.createDataFrame(rows, "table_name string, records_loaded bigint")


@dataclass
class RunSummary:
    frame: DataFrame
    elapsed_seconds: float


def run_summary(
    spark: SparkSession,
    raw_bars: DataFrame,
    raw_quotes: DataFrame,
    raw_news: DataFrame,
    holdings: DataFrame,
    as_of: dt.datetime | str | None = None,
) -> RunSummary:
    """Rows extracted per feed, the distinct tickers and the total rows the transforms yield.

    Every figure is a scalar subquery of one plan; the single result row is
    collected once, timed, and returned as a DataFrame with the elapsed time.
    """
    started = time.monotonic()

    def rows(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    symbols = raw_bars.select(
        F.array_join(F.sort_array(F.collect_set("symbol")), ", ").alias("s")
    ).scalar()
    transformed = [
        stocks.stored_bars(raw_bars),
        crypto.transform_quotes(raw_quotes, as_of),
        news.transform_news(raw_news, as_of),
        portfolio.transform_portfolio(holdings, as_of),
    ]
    total = rows(transformed[0])
    for t in transformed[1:]:
        total = total + rows(t)
    plan = spark.range(1).select(
        rows(raw_bars).alias("stock_records"),
        rows(raw_quotes).alias("crypto_records"),
        rows(raw_news).alias("news_records"),
        rows(holdings).alias("portfolio_records"),
        F.coalesce(F.nullif(symbols, F.lit("")), F.lit("N/A")).alias("stock_symbols"),
        total.alias("total_loaded"),
    )
    row = plan.first()
    frame = spark.createDataFrame(
        [tuple(row)],
        "stock_records bigint, crypto_records bigint, news_records bigint, portfolio_records bigint, "
        "stock_symbols string, total_loaded bigint",
    )
    elapsed = time.monotonic() - started
    log.info("run summary computed in %.2f s", elapsed)
    return RunSummary(frame, elapsed)
