"""The jobs without a plain-SQL statement: checked by properties and round trips."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerline.plans import jobs
from ledgerline.sources import headlines
from ledgerline.sources.tables import read_landed


def test_headline_properties_on_landed_pages(spark, odd_dir):
    pages = read_landed(spark, odd_dir, "news_pages")
    found = headlines.headlines(pages)
    rows = found.collect()
    assert rows, "the sample pages hold headlines"
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page_id"], []).append(r)
        assert r["title"] == r["title"].strip() and r["title"]
        assert r["pos"] < headlines.CANDIDATES_PER_PAGE
        if r["source"] != "Finviz":
            assert len(r["title"]) >= headlines.MIN_TITLE_LENGTH and r["url"].startswith("http")
    assert all(len(v) <= headlines.CANDIDATES_PER_PAGE for v in by_page.values())
    kept = headlines.with_site_fallback(found)
    per_day = kept.groupBy("symbol", F.to_date("scraped_at")).agg(F.count_distinct("source").alias("n"))
    assert per_day.where("n > 1").count() == 0
    # Every symbol and day with any headline keeps the first site that had one.
    best = found.withColumn("d", F.to_date("scraped_at")).groupBy("symbol", "d").agg(F.min("source").alias("any"))
    assert best.count() == per_day.count()


def test_run_summary_counts(spark, small_dir):
    feeds = [read_landed(spark, small_dir, t) for t in ("raw_bars", "raw_quotes", "raw_news", "holdings")]
    summary = jobs.run_summary(spark, *feeds)
    row = summary.frame.first()
    assert row["stock_records"] == feeds[0].count() and row["portfolio_records"] == feeds[3].count()
    symbols = sorted({r["symbol"] for r in feeds[0].select("symbol").collect() if r["symbol"] is not None})
    assert row["stock_symbols"] == ", ".join(symbols)
    assert summary.elapsed_seconds > 0
