"""Warehouse writers: keyed appends, per-run appends, guarded replace, required columns."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.plans import queries as Q
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import read_landed
from ledgerline.operators import crypto, portfolio, stocks


@pytest.fixture()
def warehouse(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    return wh


def test_create_tables_is_idempotent(warehouse):
    second = {r["table_name"]: r["created"] for r in warehouse.create_tables().collect()}
    assert second == {t: False for t in second} and len(second) == 5
    assert warehouse.read("stock_prices").count() == 0


def test_keyed_append_twice_adds_nothing(spark, warehouse, small_dir):
    rows = stocks.transform_bars(read_landed(spark, small_dir, "raw_bars"))
    n = rows.count()
    assert warehouse.append_keyed("stock_prices", rows) == n
    assert warehouse.append_keyed("stock_prices", rows) == 0
    assert warehouse.read("stock_prices").count() == n


def test_run_append_replaces_only_its_run(spark, warehouse, small_dir):
    rows = crypto.transform_quotes(read_landed(spark, small_dir, "raw_quotes"))
    n = rows.count()
    assert warehouse.append_run("crypto_prices", rows, "r1") == n
    assert warehouse.append_run("crypto_prices", rows, "r1") == n
    assert warehouse.read("crypto_prices").count() == n
    warehouse.append_run("crypto_prices", rows, "r2")
    assert warehouse.read("crypto_prices").count() == 2 * n


def test_null_required_value_fails_the_write(spark, warehouse):
    bad = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "x", None, None, None, None, None, None)],
        "timestamp timestamp, crypto_id string, price_usd double, market_cap double, volume_24h double, "
        "change_24h double, price_category string, transformed_at timestamp",
    )
    with pytest.raises(Exception, match="required"):
        warehouse.append_run("crypto_prices", bad, "bad")
    assert warehouse.read("crypto_prices").count() == 0


def test_empty_replace_keeps_snapshot(spark, warehouse, small_dir, tmp_path):
    lots = portfolio.transform_portfolio(read_landed(spark, small_dir, "holdings"))
    stored = warehouse.replace("user_portfolio", lots, str(tmp_path / "rejects"))
    assert stored == lots.where("user_id IS NOT NULL AND symbol IS NOT NULL AND quantity IS NOT NULL "
                                "AND purchase_price IS NOT NULL").count()
    assert warehouse.replace("user_portfolio", lots.limit(0)) == 0
    assert warehouse.read("user_portfolio").count() == stored


def test_daily_run_is_idempotent_and_fails_without_bars(spark, tmp_path, small_dir):
    wh = Warehouse(spark, str(tmp_path / "daily"))
    feeds = [read_landed(spark, small_dir, t) for t in ("raw_bars", "raw_quotes", "raw_news", "holdings")]
    first = {r["table_name"]: r["records_loaded"] for r in jobs.daily_transform_load(wh, *feeds, run_id="d1").collect()}
    counts = {t: wh.read(t).count() for t in ("stock_prices", "crypto_prices", "market_news", "user_portfolio")}
    assert counts == first
    again = {r["table_name"]: r["records_loaded"] for r in jobs.daily_transform_load(wh, *feeds, run_id="d1").collect()}
    assert again["stock_prices"] == 0 and again["market_news"] == 0
    assert {t: wh.read(t).count() for t in counts} == counts
    assert wh.read("pipeline_metrics").count() == 1
    empty = feeds[0].limit(0)
    with pytest.raises(jobs.EmptyFeedError):
        jobs.daily_transform_load(Warehouse(spark, str(tmp_path / "none")), empty, *feeds[1:])


def test_sql_with_bound_parameters(spark, warehouse, small_dir):
    warehouse.append_keyed("stock_prices", stocks.transform_bars(read_landed(spark, small_dir, "raw_bars")))
    out = warehouse.sql(
        "SELECT count(*) AS n FROM stock_prices WHERE symbol = :sym", {"sym": "VRZ"}
    ).first()["n"]
    assert out == warehouse.read("stock_prices").where("symbol = 'VRZ'").count()


@pytest.mark.parametrize("run_id", ["scheduled__2026-01-01T06:00:00+00:00", "run#1", "a/b%c=d"])
def test_any_run_id_can_run_again(spark, warehouse, small_dir, run_id):
    quotes = crypto.transform_quotes(read_landed(spark, small_dir, "raw_quotes"))
    for _ in range(2):
        warehouse.append_run("crypto_prices", quotes, run_id)
    assert warehouse.read("crypto_prices").count() == quotes.count()


def test_input_without_storable_rows_keeps_the_snapshot(spark, warehouse, small_dir):
    lots = portfolio.transform_portfolio(read_landed(spark, small_dir, "holdings"))
    warehouse.replace("user_portfolio", lots)
    before = warehouse.read("user_portfolio").count()
    assert before and warehouse.replace("user_portfolio", lots.withColumn("user_id", F.lit(None).cast("bigint"))) == 0
    assert warehouse.read("user_portfolio").count() == before


def test_rerun_with_fewer_days_leaves_no_stale_rows(spark, warehouse, small_dir):
    quotes = crypto.transform_quotes(read_landed(spark, small_dir, "raw_quotes"))
    warehouse.append_run("crypto_prices", quotes, "r:1")
    last = quotes.agg(F.max(F.to_date("timestamp"))).first()[0]
    fewer = quotes.where(F.to_date("timestamp") < F.lit(last))
    warehouse.append_run("crypto_prices", fewer, "r:1")
    assert 0 < warehouse.read("crypto_prices").count() == fewer.count()


def test_append_adds_new_columns(spark, warehouse, small_dir):
    quotes = crypto.transform_quotes(read_landed(spark, small_dir, "raw_quotes"))
    n = quotes.count()
    for df in (quotes, quotes.withColumn("fee", F.lit(1)), quotes):
        assert warehouse.append("crypto_prices", df) == n
    stored = warehouse.read("crypto_prices")
    assert stored.columns == [*quotes.columns, "fee"]
    assert stored.groupBy("fee").count().orderBy("fee").collect() == [(None, 2 * n), (1, n)]


def test_run_stopped_half_way_ends_as_one_run_would(spark, tmp_path, small_dir, monkeypatch):
    feeds = [read_landed(spark, small_dir, t) for t in ("raw_bars", "raw_quotes", "raw_news", "holdings")]
    whole, stopped = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "stopped"))
    jobs.daily_transform_load(whole, *feeds, run_id="a:b#1")
    with monkeypatch.context() as m:
        m.setattr(stopped, "replace", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.daily_transform_load(stopped, *feeds, run_id="a:b#1")
    jobs.daily_transform_load(stopped, *feeds, run_id="a:b#1")
    one, two = (w.read("pipeline_metrics").drop("execution_time_seconds").collect() for w in (whole, stopped))
    assert one == two and len(one) == 1 and one[0]["records_loaded"] > 0
    for table in ("stock_prices", "crypto_prices", "market_news", "user_portfolio"):
        assert whole.read(table).exceptAll(stopped.read(table)).isEmpty()
        assert whole.read(table).count() == stopped.read(table).count() > 0


def test_a_replace_that_fails_keeps_the_old_snapshot(spark, warehouse, small_dir):
    lots = portfolio.transform_portfolio(read_landed(spark, small_dir, "holdings"))
    n = warehouse.replace("user_portfolio", lots)
    held = warehouse.read("user_portfolio")
    bad = lots.withColumn("symbol", F.when(F.col("holding_id") % 7 == 3, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("symbol")))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace("user_portfolio", bad)
    assert warehouse.read("user_portfolio").count() == n
    fewer = warehouse.replace("user_portfolio", lots.where("user_id > 3"))
    assert warehouse.read("user_portfolio").count() == fewer < n
    assert held.count() == n  # a reader that has started keeps its snapshot


def test_readers_see_a_run_whole_or_not_at_all(spark, tmp_path, small_dir):
    columns = {"raw_bars": "extraction_timestamp", "raw_quotes": "timestamp", "raw_news": "scraped_at", "holdings": "created_at"}
    for name, c in columns.items():  # the newest bars of each fetch, as every day is a partition
        rows = read_landed(spark, small_dir, name).where(F.col(c).between("2024-01-01", "2025-12-31"))
        rows = rows.where(F.datediff(c, "date") < 8) if name == "raw_bars" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {}
    for r in Q.daily_run_publish(spark, str(tmp_path)).collect():
        counts.setdefault(r.phase, {})[r.table_name] = r.row_count
    assert counts["run 1"] == counts["run 2 stopped"] and min(counts["run 1"].values()) > 0
    wh = Warehouse(spark, str(tmp_path / "unstopped"))
    feeds = [read_landed(spark, str(tmp_path), name) for name in columns]
    cutoff = F.lit("2025-01-01 00:00:00+00:00").cast("timestamp")
    jobs.daily_transform_load(wh, *(f.where(F.col(c) < cutoff) for f, c in zip(feeds, columns.values())), run_id="1")
    after = [f.where(F.col(c) >= cutoff) for f, c in zip(feeds[:3], columns.values())]
    jobs.daily_transform_load(wh, *after, feeds[3], run_id="2")
    assert counts["run 2 complete"] == {t: wh.read(t).count() for t in jobs.TABLE_ORDER}
    assert counts["run 2 complete"]["stock_prices"] > counts["run 1"]["stock_prices"]
    assert wh.read("pipeline_metrics").count() == 2
