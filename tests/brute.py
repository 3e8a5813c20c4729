"""Plain-Python statements of the body flatteners, used to check the Spark jobs.

They read the landed Parquet files with pyarrow and apply the rules row by row;
slow, but independent of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
_NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def number(text):
    if text is None:
        return None
    s = str(text).strip(WS)
    if not _NUM.fullmatch(s):
        return None
    return float(s)


def whole(text):
    if text is None:
        return None
    s = str(text).strip(WS)
    if not _NUM.fullmatch(s):
        return None
    if re.fullmatch(r"[+-]?[0-9]+", s):
        return int(s)
    v = float(s)
    return None if math.isinf(v) or math.isnan(v) else int(v)


def _pairs(text):
    try:
        return json.loads(text, object_pairs_hook=lambda kv: kv)
    except (ValueError, TypeError):
        return None


def _scalar_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def bar_rows(data_dir: str) -> list[tuple]:
    out = []
    for r in read(data_dir, "bar_bodies"):
        top = _pairs(r["body"]) if r["body"] else None
        if not isinstance(top, list):
            continue
        series = [v for k, v in top if k == "Time Series (Daily)"]
        if not series or not isinstance(series[0], list):
            continue
        entries = series[0]
        names = []
        ok = True
        for day, fields in entries:
            if not isinstance(fields, list) or not _DAY.fullmatch(day):
                ok = False
                break
            try:
                dt.date.fromisoformat(day)
            except ValueError:
                ok = False
                break
            for k, v in fields:
                if k not in names:
                    names.append(k)
                t = _scalar_text(v)
                if t not in (None, "") and number(t) is None:
                    ok = False
        if not ok or len(names) != 5:
            continue
        for pos, (day, fields) in enumerate(entries):
            if not fields:
                continue
            d = {}
            for k, v in fields:
                d.setdefault(k, _scalar_text(v))
            vals = [d.get(n) for n in names]
            vals = [None if v == "" else v for v in vals]
            out.append(
                (
                    r["payload_id"],
                    pos,
                    dt.date.fromisoformat(day),
                    *[number(v) for v in vals[:4]],
                    whole(vals[4]),
                    r["symbol"],
                    r["fetched_at"],
                )
            )
    return out


def quote_rows(data_dir: str) -> list[tuple]:
    keys = ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change")
    out = []
    for r in read(data_dir, "quote_bodies"):
        top = _pairs(r["body"]) if r["body"] else None
        if not isinstance(top, list) or not top or not all(isinstance(v, list) for _, v in top):
            continue
        for coin, fields in top:
            d = {}
            for k, v in fields:
                d.setdefault(k, v)
            vals = [(0.0 if k not in d else number(_scalar_text(d[k]))) for k in keys]
            out.append((r["payload_id"], coin, *vals, r["fetched_at"]))
    return out


def history_rows(data_dir: str) -> list[tuple]:
    out = []
    for r in read(data_dir, "history_bodies"):
        top = _pairs(r["body"]) if r["body"] else None
        if not isinstance(top, list):
            continue
        prices = [v for k, v in top if k == "prices"]
        if not prices or not isinstance(prices[0], list):
            continue
        p = prices[0]
        if not all(isinstance(e, list) for e in p) or max(map(len, p), default=0) != 2:
            continue
        for pos, e in enumerate(p):
            ms = number(_scalar_text(e[0])) if e else None
            ts = None
            if ms is not None:
                ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(ms))
            price = number(_scalar_text(e[1])) if len(e) > 1 else None
            out.append((r["payload_id"], pos, ts, price, r["coin_id"]))
    return out
