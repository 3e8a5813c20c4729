"""Physical plan shape: shuffles, pruning and where Python runs."""

from __future__ import annotations

import re

from ledgerline.operators import crypto, news, portfolio, stocks
from ledgerline.plans import queries as Q
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources import headlines
from ledgerline.sources.tables import read_landed

PYTHON_NODES = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stock_transform_shuffles_rows_once(spark, small_dir):
    plan = _plan(stocks.transform_bars(read_landed(spark, small_dir, "raw_bars")))
    keyed = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    # Rows move once, keyed by (symbol, segment); windows and de-duplication share it.
    row_shuffles = [k for k in keyed if "_seg" in k]
    assert len(row_shuffles) == 1 and row_shuffles[0].startswith("symbol")
    assert not any("date" in k and "_seg" in k for k in keyed)


def test_history_prunes_day_partitions_and_columns(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    wh.append_keyed("stock_prices", stocks.transform_bars(read_landed(spark, small_dir, "raw_bars")))
    plan = _plan(stocks.history(wh.read("stock_prices"), ["VRZ"], "Last 30 Days"))
    assert "PartitionFilters: [isnotnull(date" in plan and ">= 2025-12-03" in plan
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,VRZ)]" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "open#" not in scanned and "extraction_timestamp#" not in scanned


def test_python_runs_only_for_html(spark, small_dir):
    jvm_only = [
        stocks.transform_bars(read_landed(spark, small_dir, "raw_bars")),
        crypto.transform_quotes(read_landed(spark, small_dir, "raw_quotes")),
        news.transform_news(read_landed(spark, small_dir, "raw_news")),
        portfolio.transform_portfolio(read_landed(spark, small_dir, "holdings")),
    ]
    for df in jvm_only:
        assert not any(node in _plan(df) for node in PYTHON_NODES)
    assert "MapInPandas" in _plan(headlines.headlines(read_landed(spark, small_dir, "news_pages")))


def test_dedupe_aggregates_before_shuffle(spark, small_dir):
    plan = _plan(news.transform_news(read_landed(spark, small_dir, "raw_news")))
    assert "partial_min" in plan


def test_keyed_append_reads_only_incoming_days(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    rows = stocks.transform_bars(read_landed(spark, small_dir, "raw_bars"))
    wh.append_keyed("stock_prices", rows.where(F.col("date") < "2025-01-01"))
    late = rows.where(F.col("date") >= "2025-01-01")
    stored = wh.read("stock_prices").select("symbol", "date").join(late.select("date").distinct(), "date", "left_semi")
    fresh = late.join(stored, ["symbol", "date"], "left_anti")
    fresh.collect()
    plan = _plan(fresh)
    stored_scan = re.search(r"FileScan parquet \[symbol#\d+,date#\d+\][^\n]*", plan).group(0)
    assert "dynamicpruningexpression(date" in stored_scan
    assert wh.append_keyed("stock_prices", late) == late.count()
    assert wh.read("stock_prices").count() == rows.count()


def test_counts_and_sums_plan_no_window(spark, small_dir):
    for query in (Q.stock_avg_price_change, Q.stock_total_volume, Q.stock_coverage, Q.stock_daily_volume):
        assert "Window" not in _plan(query(spark, small_dir))
