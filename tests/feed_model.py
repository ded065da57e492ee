"""Straightforward single-process models of the feed rules, used to check the Spark jobs.

They read the landed tables with pyarrow and apply each rule row by row in
plain Python, the way the rules are written down, so they share no code with
the Spark plans.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)
DECIMAL_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


class Num(str):
    """A JSON number, kept as the text it was written with."""


def loads(text):
    return json.loads(text, parse_float=Num, parse_int=Num, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def naive_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def rows(path, columns=None):
    table = pq.read_table(path, columns=columns)
    out = table.to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, datetime):
                r[k] = naive_utc(v)
    return out


def text_of(value):
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def q4(text):
    try:
        return Decimal(str(text).strip()).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None


def int_digits(d: Decimal) -> int:
    whole = abs(d).to_integral_value(rounding="ROUND_DOWN")
    return len(str(whole)) if whole != 0 else 0


# ------------------------------------------------------------------ trades


def parse_frames(frames):
    """(frame, parsed object or None when not a JSON object)."""
    out = []
    for f in frames:
        try:
            obj = loads(f["payload"])
        except (ValueError, TypeError):
            obj = None
        out.append((f, obj if isinstance(obj, dict) else None))
    return out


def decoded(frames):
    res = []
    for f, obj in parse_frames(frames):
        if obj is None or obj.get("type") != "trade" or not isinstance(obj.get("data"), list):
            continue
        for pos, e in enumerate(obj["data"]):
            e = e if isinstance(e, dict) else {}
            c = e.get("c")
            clist = c if isinstance(c, list) and all(isinstance(x, str) and not isinstance(x, Num) for x in c) else None
            res.append({
                "frame_seq": f["frame_seq"], "pos": pos, "received_at": f["received_at"],
                "s": text_of(e.get("s")), "p": text_of(e.get("p")), "v": text_of(e.get("v")), "t": text_of(e.get("t")),
                "c": clist, "_p_num": isinstance(e.get("p"), Num), "_v_num": isinstance(e.get("v"), Num),
                "_c_raw": c,
            })
    return res


def reason(el):
    s, p, v, t = el["s"], el["p"], el["v"], el["t"]
    if s is None or s == "":
        return "missing_symbol"
    if p is None:
        return "missing_price"
    if v is None:
        return "missing_volume"
    tv = q4(t) if t is not None else None
    if tv is None or tv == 0:
        return "missing_timestamp"
    if not (el["_p_num"] or DECIMAL_TEXT.match(p)):
        return "bad_price"
    if not (el["_v_num"] or DECIMAL_TEXT.match(v)):
        return "bad_volume"
    if len(s) > 10:
        return "symbol_too_long"
    if int_digits(q4(p)) > 8:
        return "price_out_of_range"
    if int_digits(q4(v)) > 14:
        return "volume_out_of_range"
    return None


def rejects(frames):
    out = set()
    for f, obj in parse_frames(frames):
        if obj is None:
            out.add((f["frame_seq"], -1, f["received_at"], "bad_json"))
    for el in decoded(frames):
        r = reason(el)
        if r:
            out.add((el["frame_seq"], el["pos"], el["received_at"], r))
    return out


def normalized(el):
    ms = Decimal(el["t"].strip())
    ts = EPOCH + timedelta(microseconds=int(ms * 1000))
    c = el["_c_raw"]
    conds = [text_of(x) for x in c] if isinstance(c, list) else []
    return (el["s"], ts, q4(el["p"]), q4(el["v"])), conds


def valid(frames):
    out = []
    for el in decoded(frames):
        if reason(el) is None:
            key, conds = normalized(el)
            out.append((key, conds, (el["received_at"], el["frame_seq"], el["pos"])))
    return out


def dedup(frames):
    best = {}
    for key, conds, order in valid(frames):
        if key not in best or order < best[key][1]:
            best[key] = (conds, order)
    return best


# ------------------------------------------------------------------ news


def explode(responses):
    out = []
    for r in responses:
        try:
            arr = json.loads(r["payload"])
        except (ValueError, TypeError):
            continue
        if not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            aid = e.get("id") if isinstance(e, dict) else None
            aid = aid if isinstance(aid, int) and not isinstance(aid, bool) else None
            dt = e.get("datetime") if isinstance(e, dict) else None
            pub = None
            if isinstance(dt, (int, float)) and not isinstance(dt, bool) and dt != 0:
                pub = EPOCH + timedelta(microseconds=int(Decimal(str(dt)) * 1_000_000))
            out.append({"response_id": r["response_id"], "pos": pos, "symbol": r["symbol"], "fetched_at": r["fetched_at"],
                        "article_id": aid, "published_at": pub, "element": e})
    return out


def ranks(watchlist):
    return {w["symbol"]: w["symbol_rank"] for w in watchlist if w["symbol"] is not None}


def order_in_poll(copy, rank):
    return (rank.get(copy["symbol"], 2**31 - 1), copy["symbol"], copy["response_id"], copy["pos"])


def kept(copies, rank):
    best = {}
    for c in copies:
        if c["article_id"] is None:
            continue
        k = (c["fetched_at"], c["article_id"])
        if k not in best or order_in_poll(c, rank) < order_in_poll(best[k], rank):
            best[k] = c
    return best


def news_reason(e):
    h = e.get("headline") if isinstance(e, dict) else None
    if not isinstance(h, str) or h == "":
        return "missing_headline"
    dt = e.get("datetime")
    if dt is None or dt == 0 or isinstance(dt, bool):
        return "missing_datetime"
    src = e.get("source")
    if isinstance(src, str) and len(src) > 100:
        return "source_too_long"
    cat = e.get("category")
    if isinstance(cat, str) and len(cat) > 50:
        return "category_too_long"
    return None


def field(e, name):
    if name not in e:
        return ""
    v = e[name]
    return None if v is None else text_of(v)


def normalized_news(copies, rank):
    out = []
    for c in kept(copies, rank).values():
        e = c["element"]
        if news_reason(e) is None:
            out.append(dict(c, headline=e["headline"], summary=field(e, "summary"), source=field(e, "source"),
                            url=field(e, "url"), category=field(e, "category")))
    return out


def first_valid(copies, rank):
    best = {}
    for n in normalized_news(copies, rank):
        k = n["article_id"]
        o = (n["fetched_at"],) + order_in_poll(n, rank)
        if k not in best or o < best[k][0]:
            best[k] = (o, n)
    return {k: v[1] for k, v in best.items()}


def group_count(items, key):
    out = defaultdict(int)
    for i in items:
        out[key(i)] += 1
    return out
