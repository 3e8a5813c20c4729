"""Month-end statements on small portfolios."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import portfolio

LOTS = "user_id long, symbol string, asset_type string, purchase_date date, quantity double, purchase_price double, cost_basis double"


def statements(spark, lots, closes=(), quotes=(), as_of="2020-04-30T06:00:00"):
    held = [(u, s, k, d, q, p, None if None in (q, p) else q * p) for u, s, k, d, q, p in lots]
    found = portfolio.monthly_value(
        spark.createDataFrame(held, LOTS),
        spark.createDataFrame(list(closes), "symbol string, date date, close double"),
        spark.createDataFrame(list(quotes), "crypto_id string, timestamp timestamp, price_usd double"),
        as_of,
    )
    return {(r.user_id, r.month_end.month): tuple(r)[2:] for r in found.collect()}


def day(month, d, year=2020):
    return dt.date(year, month, d)


def test_a_lot_takes_the_newest_price_up_to_the_month_end(spark):
    closes = [("A", day(12, 2, 2019), 1.0), ("A", day(2, 29), 3.0), ("A", day(2, 28), 2.0), ("A", day(4, 30), 5.0), ("A", day(5, 1), 9.0)]
    lots = [(1, " a ", "Stock", day(1, 31), 10.0, 2.0), (1, "A", "stock", day(3, 1), 1.0, 4.0)]
    assert statements(spark, lots, closes) == {
        (1, 1): (1, 1, 20.0, 10.0), (1, 2): (1, 1, 20.0, 30.0), (1, 3): (2, 2, 24.0, 33.0), (1, 4): (2, 2, 24.0, 55.0),
    }
    assert set(statements(spark, lots, closes, as_of="2020-04-29T23:00:00")) == {(1, 1), (1, 2), (1, 3)}
    assert statements(spark, lots, closes, as_of="2019-06-01T00:00:00") == {}


def test_lots_without_a_price_count_but_have_no_value(spark):
    noon = dt.datetime(2020, 3, 31, 12)
    quotes = [("coin", noon, 7.0), ("coin", noon, 8.0), ("coin", dt.datetime(2020, 3, 31, 11), 99.0)]
    lots = [
        (None, "COIN", "crypto", day(1, 1, 2018), 2.0, 1.0),
        (None, "coin", "crypto", day(4, 1), None, 1.0),
        (None, "coin", None, day(4, 1), 1.0, 1.0),
        (None, "coin", "crypto", None, 1.0, 1.0),
        (2, "coin", "crypto", day(5, 1), 1.0, 1.0),
    ]
    nothing = (1, 0, None, None)
    assert statements(spark, lots, quotes=quotes) == {
        (None, 1): nothing, (None, 2): nothing, (None, 3): (1, 1, 2.0, 16.0), (None, 4): (3, 1, 2.0, 16.0),
    }
