"""Combined batches, daily coin bars and added columns, on small rows and the samples."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import crypto


def test_daily_coin_bars(spark):
    def point(payload, pos, day, hour, price):
        return payload, pos, dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc), price, "coin"

    points = [point(1, 0, 1, 3, 10.0), point(1, 1, 1, 9, 30.0), point(1, 2, 1, 20, 20.0), point(1, 3, 3, 1, 25.0)]
    points += [point(2, 0, 3, 1, 99.0), point(2, 1, 3, 2, None), point(2, 2, 4, 2, 0.0), point(2, 3, 5, 2, 5.0)]
    points.append((3, 0, None, 1.0, "coin"))
    schema = "payload_id long, pos int, timestamp timestamp, price double, crypto_id string"
    bars = sorted(crypto.daily_bars(spark.createDataFrame(points, schema)).collect())
    assert [(r.date.day, r.open, r.high, r.low, r.close, r.points) for r in bars] == [
        (1, 10.0, 30.0, 10.0, 20.0, 3), (3, 25.0, 25.0, 25.0, 25.0, 1), (4, 0.0, 0.0, 0.0, 0.0, 1), (5, 5.0, 5.0, 5.0, 5.0, 1),
    ]
    assert [r.daily_return for r in bars] == [None, 0.25, -1.0, None]
    assert bars[3].ma_7 == 12.5 and bars[1].volatility_30d is None and bars[3].volatility_30d == pytest.approx(0.8838834764831844)
