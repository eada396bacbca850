"""Plain-Python statement of the document cleaning rules, used as a test oracle.

It reads each document with the standard ``json`` module and applies the rules
record by record, independently of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INFINITY_TEXT = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
FOUR = Decimal("0.0001")


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


def provider(key: str):
    if key.startswith("fred/"):
        return "fred"
    if key.startswith("alpha_vantage/"):
        return "alpha_vantage"
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def number(text):
    if text is None:
        return None
    if DECIMAL_TEXT.fullmatch(text):
        return float(text)
    if INFINITY_TEXT.fullmatch(text):
        return float("-inf") if text.startswith("-") else float("inf")
    return None


def iso(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def rounded(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(FOUR, rounding=ROUND_HALF_UP)


def overflow(x) -> bool:
    if x is None or math.isnan(x):
        return False
    if math.isinf(x):
        return True
    return abs(rounded(x)) >= Decimal(10) ** 11


def parse(key: str, body: str) -> dict:
    out = {"reason": None, "records": None, "value_field": None}
    prov = provider(key)
    if prov is None:
        out["reason"] = "unknown_source"
        return out
    try:
        doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=_not_json)
    except ValueError:
        out["reason"] = "malformed_json"
        return out
    arr = doc.get("observations" if prov == "fred" else "data") if isinstance(doc, dict) else None
    if not isinstance(arr, list):
        out["reason"] = "missing_root"
        return out
    out["records"] = arr
    if any("value" in r for r in arr):
        out["value_field"] = "value"
    elif prov == "alpha_vantage" and any("price" in r for r in arr):
        out["value_field"] = "price"
    read = "value" if prov == "fred" else (out["value_field"] or "price")
    out["raw_dates"] = [as_text(r.get("date")) for r in arr]
    out["raw_values"] = [as_text(r.get(read)) for r in arr]
    out["numbers"] = [number(t) for t in out["raw_values"]]
    if not arr or out["value_field"] is None:
        out["reason"] = "missing_field"
    elif any(iso(d) is None for d in out["raw_dates"]):
        out["reason"] = "bad_date"
    elif any(overflow(x) for x in out["numbers"]):
        out["reason"] = "overflow"
    return out


def filled(numbers):
    last = None
    res = []
    for x in numbers:
        if x is not None:
            last = x
        res.append(last)
    return res


def clean(doc: dict, order: str = "payload"):
    """{date: Decimal} for an accepted document."""
    recs = list(zip([iso(d) for d in doc["raw_dates"]], range(len(doc["numbers"])), doc["numbers"]))
    if order == "date":
        recs.sort(key=lambda r: (r[0], r[1]))
    vals = filled([r[2] for r in recs])
    out = {}
    for (d, pos, _), v in zip(recs, vals):
        if v is None:
            continue
        prev = out.get(d)
        if prev is None or prev[0] < pos:
            out[d] = (pos, rounded(v))
    return {d: v for d, (_, v) in out.items()}


def distinct_documents(rows):
    """rows of (landing_key, body, fetched_at) with copies removed."""
    seen = {}
    for key, body, fetched in rows:
        seen[(key, fetched)] = body
    return seen
