"""Small hand-built inputs with known answers, including the awkward rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from ledgerline.functions import parse_number, parse_whole_number
from ledgerline.operators import crypto, news, portfolio, stocks
from ledgerline.operators.rolling import segment_with_halo
from ledgerline.sources import headlines
from ledgerline import schemas

AS_OF = dt.datetime(2024, 3, 1, 6, 0, 0)


def _bars(spark, rows):
    """rows: (ingest_seq, symbol, date, close, volume) with prices as text."""
    full = [
        (seq, sym, dt.date.fromisoformat(day), close, close, close, close, vol, dt.datetime(2024, 6, 1, 6))
        for seq, sym, day, close, vol in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_BARS)


def test_step_order_of_the_stock_transform(spark):
    # Duplicates and invalid rows feed the windows before they are dropped.
    raw = _bars(
        spark,
        [
            (1, "A", "2024-01-01", "100", "10"),
            (2, "A", "2024-01-02", "110", "10"),
            (3, "A", "2024-01-02", "120", "10"),
            (4, "A", "2024-01-03", None, "10"),
            (5, "A", "2024-01-04", "0", "10"),
            (6, "A", "2024-01-05", "50", "10"),
        ],
    )
    out = {r["date"].isoformat(): r for r in stocks.transform_bars(raw, AS_OF).collect()}
    assert sorted(out) == ["2024-01-01", "2024-01-02", "2024-01-05"]
    assert out["2024-01-01"]["daily_return"] is None and out["2024-01-01"]["ma_7"] == 100
    assert out["2024-01-02"]["daily_return"] == pytest.approx(0.1)
    assert out["2024-01-02"]["ma_7"] == pytest.approx(105)
    assert out["2024-01-02"]["volatility_30d"] is None
    last = out["2024-01-05"]
    assert last["daily_return"] is None  # previous close was 0
    assert last["ma_7"] == pytest.approx(76)
    assert last["volatility_30d"] == pytest.approx(0.632477, abs=1e-6)
    assert last["transformed_at"] == AS_OF


def test_arrival_order_reverses_newest_first_feeds(spark):
    raw = _bars(spark, [(1, "A", "2024-01-02", "110", "1"), (2, "A", "2024-01-01", "100", "1")])
    filled = stocks.fill_missing(stocks.coerce_bars(raw))
    by_date = {r["date"].day: r["daily_return"] for r in stocks.with_indicators(filled, "date").collect()}
    by_arrival = {r["date"].day: r["daily_return"] for r in stocks.with_indicators(filled, "arrival").collect()}
    assert by_date[2] == pytest.approx(0.1) and by_date[1] is None
    assert by_arrival[1] == pytest.approx(-0.090909, abs=1e-6) and by_arrival[2] is None


def test_text_numbers(spark):
    # Made-up feed values covering every accepted and rejected form.
    values = [" 1.5 ", "1.234e6", " 12　", "-3", ".5", "", "NaN", "null", "abc", "1,234.50", "-", "1.5d", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [
        (r["n"], r["w"])
        for r in df.select(parse_number("v").alias("n"), parse_whole_number("v").alias("w")).collect()
    ]
    assert got[:5] == [(1.5, 1), (1234000.0, 1234000), (12.0, 12), (-3.0, -3), (0.5, 0)]
    assert all(n is None and w is None for n, w in got[5:])


def test_price_category_edges(spark):
    prices = ["-1", "0", "100", "100.01", "1000", "10000", "10000.01", None]
    df = spark.createDataFrame(
        [("c", p, dt.datetime(2024, 1, 1)) for p in prices], "crypto_id string, price_usd string, timestamp timestamp"
    )
    got = [r["price_category"] for r in crypto.categorize_quotes(df).collect()]
    assert got == [None, None, "low", "medium", "medium", "high", "very_high", None]


def test_title_strip_and_length(spark):
    # A made-up headline wrapped in tab, newline, no-break and ideographic spaces.
    df = spark.createDataFrame([(1, "A", "\t\n Rally 📈 ahead　 "), (2, "A", None)], "ingest_seq long, symbol string, title string")
    rows = news.clean_title(df).collect()
    assert rows[0]["title"] == "Rally 📈 ahead" and rows[0]["title_length"] == 13
    assert rows[1]["title"] is None and rows[1]["title_length"] is None


def test_keyword_flags_are_substrings(spark):
    df = spark.createDataFrame([("Glossy nonprofit is declining",), (None,)], "title string")
    rows = news.with_flags(df).collect()
    assert rows[0]["has_profit"] and rows[0]["has_loss"] and not rows[0]["has_decline"]
    assert all(rows[1][f"has_{k}"] is False for k in ("earnings", "bullish", "bearish"))


def test_sentiment_counts_subtract_both_twice(spark):
    df = spark.createDataFrame([("bullish and bearish",)], "title string")
    counts = news.sentiment_counts(news.with_flags(df)).first()
    assert (counts["bullish"], counts["bearish"], counts["neutral"], counts["both"], counts["true_neutral"]) == (
        1,
        1,
        -1,
        1,
        0,
    )
    label = news.sentiment_label(df).first()["sentiment"]
    assert label == "bullish"
    dist = {r["sentiment"]: r["share"] for r in news.sentiment_distribution(news.sentiment_counts(news.with_flags(df))).collect()}
    assert dist == {"Bullish": 1.0, "Bearish": 1.0, "Neutral": -1.0}


def test_mean_of_symbol_means(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 1.0), ("A", 1.0), ("B", 5.0)], "symbol string, price_change_pct double")
    assert stocks.avg_price_change(df).first()["avg_change"] == pytest.approx(3.0)


def test_latest_quote_takes_each_column_from_its_newest_value(spark):
    # Made-up quotes for the test.
    rows = [
        (dt.datetime(2024, 1, 1), "btc", 10.0, 500.0, 1.0, 0.5, "low"),
        (dt.datetime(2024, 1, 2), "btc", 11.0, None, 2.0, -0.5, "low"),
    ]
    df = spark.createDataFrame(
        rows,
        "timestamp timestamp, crypto_id string, price_usd double, market_cap double, volume_24h double, "
        "change_24h double, price_category string",
    )
    r = crypto.latest_quote(df).first()
    assert (r["price_usd"], r["market_cap"], r["timestamp"]) == (11.0, 500.0, dt.datetime(2024, 1, 2))
    card = crypto.quote_cards(crypto.latest_quote(df)).first()
    assert (card["name"], card["price_text"], card["change_text"], card["up"]) == ("BTC", "$11.00", "-0.50%", False)


def test_money_text_rounds_like_python(spark):
    values = [1234.5, -3.0, 0.125, 1.005, 2.675, 12345.675, 1e15 + 0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    from ledgerline.functions import money_text

    got = [r[0] for r in df.select(money_text("x")).collect()]
    assert got == ["$" + format(v, ",.2f") for v in values]


def test_five_lots(spark):
    # Made-up portfolio lots for the test; tickers and coin ids are sample values.
    lots = [
        (1, 1, "AAPL", 10, 150, "2024-01-15", "stock"),
        (2, 1, "GOOGL", 5, 140, "2024-02-01", "stock"),
        (3, 1, "MSFT", 8, 380, "2024-01-20", "stock"),
        (4, 1, "bitcoin", 0.5, 45000, "2024-01-10", "crypto"),
        (5, 1, "ethereum", 2, 2500, "2024-02-05", "crypto"),
    ]
    from decimal import Decimal

    df = spark.createDataFrame(
        [
            (h, u, s, Decimal(str(q)), Decimal(str(p)), dt.date.fromisoformat(d), t, dt.datetime(2024, 2, 10))
            for h, u, s, q, p, d, t in lots
        ],
        schemas.HOLDINGS,
    )
    out = portfolio.transform_portfolio(df, AS_OF)
    got = {r["symbol"]: (r["cost_basis"], r["holding_days"]) for r in out.collect()}
    assert got == {
        "AAPL": (1500.0, 46),
        "GOOGL": (700.0, 29),
        "MSFT": (3040.0, 41),
        "bitcoin": (22500.0, 51),
        "ethereum": (5000.0, 25),
    }
    total = [r for r in portfolio.summary(out).collect() if r["overall"]][0]
    assert total["holdings"] == 5 and total["total_cost"] == 32740 and total["avg_holding_days"] == pytest.approx(38.4)
    by_type = {r["asset_type"]: r["cost_basis"] for r in portfolio.allocation(out, "asset_type").collect()}
    assert by_type == {"stock": 5240.0, "crypto": 27500.0}
    shares = [r["share"] for r in portfolio.allocation(out, "symbol").collect()]
    assert math.isclose(sum(shares), 1.0)


def _page(spark, site, html, page_id=1, symbol="ABC"):
    url = {"site_a": "https://a.example/q/ABC", "site_b": "https://b.example/q", "site_c": "https://c.example/q"}[site]
    return spark.createDataFrame(
        [(page_id, site, symbol, url, html, dt.datetime(2024, 1, 2, 6))], schemas.NEWS_PAGES
    )


def test_first_ten_candidates_then_length_rule(spark):
    # Made-up page: 12 links, the first 3 too short.
    links = [f'<a class="link" href="/n/{i}">{"short" if i < 3 else "A long enough made-up headline " + str(i)}</a>' for i in range(12)]
    df = _page(spark, "site_b", "<html><body>" + "".join(links) + "</body></html>")
    rows = headlines.headlines(df).collect()
    assert len(rows) == 7
    assert rows[0]["url"] == "https://b.example/n/3" and rows[0]["source"] == "MarketWatch"


def test_url_rewrite_is_plain_concatenation(spark):
    title = "A long enough made-up headline"
    html = "".join(
        f'<a class="subtle-link" href="{h}">{title} {i}</a>' for i, h in enumerate(["/a", "https://x/a", "//x/a", ""])
    )
    rows = headlines.headlines(_page(spark, "site_a", html)).orderBy("pos").collect()
    assert [r["url"] for r in rows] == ["https://a.example/a", "https://x/a", "https://a.example//x/a"]


def test_title_length_boundary(spark):
    t19, t20 = "x" * 19, "y" * 20
    b = headlines.headlines(_page(spark, "site_b", f'<a class="link" href="/1">{t19}</a><a class="link" href="/2">{t20}</a>'))
    assert [r["title"] for r in b.collect()] == [t20]
    c_html = f'<table class="fullview-news-outer"><tr><td><a href="/1">{t19}</a></td></tr><tr><td>no link</td></tr><tr><td><a href="/2"> {t20} </a></td></tr></table>'
    c = headlines.headlines(_page(spark, "site_c", c_html)).orderBy("pos").collect()
    assert [(r["pos"], r["title"], r["url"]) for r in c] == [(0, t19, "/1"), (2, t20, "/2")]


def test_heading_tier_blocks_other_tiers_and_falls_back(spark):
    # Made-up site_a page whose h3 match hides the valid subtle-link anchors.
    a_html = (
        '<h3 class="Mb(5px)"><a href="/x">A long enough made-up headline</a></h3>'
        '<a class="subtle-link" href="/y">Another long enough made-up headline</a>'
    )
    b_html = '<a class="link" href="/z">A long enough fallback headline here</a>'
    pages = _page(spark, "site_a", a_html, 1).unionByName(_page(spark, "site_b", b_html, 2))
    found = headlines.headlines(pages)
    assert found.where("source = 'Yahoo Finance'").count() == 0
    kept = headlines.with_site_fallback(found).collect()
    assert [r["source"] for r in kept] == ["MarketWatch"]


def test_malformed_pages_yield_nothing(spark):
    bad = ["", None, "<html><body><a class='link' href='/x'>trunc", "<<<>>>&&&", "<table class='fullview-news-outer'><tr>"]
    df = spark.createDataFrame(
        [(i, "site_b", "S", "https://b.example/q", h, dt.datetime(2024, 1, 1)) for i, h in enumerate(bad)],
        schemas.NEWS_PAGES,
    )
    assert headlines.headlines(df).count() == 0


def test_entities_nested_tags_and_spaces_in_titles(spark):
    html = '<a class="link" href="/n">  Caf&eacute; <b>chain</b> &amp; partners post growth\n</a>'
    row = headlines.headlines(_page(spark, "site_b", html)).first()
    assert row["title"] == "Café chain & partners post growth"


def test_history_filter_after_indicators(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    raw = _bars(spark, [(i + 1, "A", d.isoformat(), str(100 + i), "5") for i, d in enumerate(days)])
    prices = stocks.transform_bars(raw, dt.datetime(2024, 2, 10, 6))
    recent = stocks.history(prices, ["A"], "Last 7 Days", dt.datetime(2024, 2, 10, 6)).collect()
    assert [r["date"] for r in recent] == sorted([d for d in days if d >= dt.date(2024, 2, 3)], reverse=True)
    assert recent[0]["ma_30"] == pytest.approx(sum(range(110, 140)) / 30)
    assert stocks.history(prices, [], "All Time").count() == 0


def test_batches_read_as_one_scan(spark, small_dir, odd_dir):
    from ledgerline.sources.tables import read_landed, read_landed_batches, union_feeds

    both = read_landed_batches(spark, [small_dir, odd_dir], "raw_quotes")
    assert both.count() == read_landed(spark, small_dir, "raw_quotes").count() + read_landed(
        spark, odd_dir, "raw_quotes"
    ).count()
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    stacked = union_feeds([both.select("crypto_id"), both.select("crypto_id", "price_usd")])
    assert stacked.columns == ["crypto_id", "price_usd"]


def test_approximate_quartiles_stay_within_rank_bound(spark, odd_dir):
    from ledgerline.sources.tables import read_landed

    prices = stocks.transform_bars(read_landed(spark, odd_dir, "raw_bars"))
    returns = {}
    for r in prices.select("symbol", "daily_return").collect():
        if r["daily_return"] is not None:
            returns.setdefault(r["symbol"], []).append(r["daily_return"])
    for row in stocks.return_quartiles_approx(prices).collect():
        values = sorted(returns.get(row["symbol"], []))
        n = len(values)
        assert row["n"] == n
        if n == 0:
            assert row["q1"] is None and row["median"] is None and row["q3"] is None
            continue
        for q, p in ((row["q1"], 0.25), (row["median"], 0.5), (row["q3"], 0.75)):
            assert q in values
            low = sum(v < q for v in values)
            high = sum(v <= q for v in values)
            assert low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1


def test_segments_keep_null_keys_and_add_few_copies(spark):
    rows = [("A", "2025-01-02")] * 1000 + [("A", "2025-01-03")] * 5 + [(None, "2025-01-02"), ("B", None)]
    df = spark.createDataFrame(rows, "symbol string, day string")
    cut = segment_with_halo(df, ["symbol"], F.col("day"), 30, segment_rows=10)
    assert cut.where("not _halo").count() == len(rows)
    assert cut.where("_halo").count() <= 1000
