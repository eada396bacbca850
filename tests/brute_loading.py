"""Sequential, row-at-a-time statement of the load rules, used as a test oracle.

Catalog rows and staged batches are applied one after another, the way a
single-threaded loader would, so the set-based Spark jobs can be checked
against it.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pyarrow.parquet as pq

from tests import brute_cleaning as B

AS_OF = dt.datetime(2027, 1, 1)
TTL = dt.timedelta(seconds=86_400)


def _naive(ts):
    if ts is not None and ts.tzinfo is not None:
        ts = (ts - ts.utcoffset()).replace(tzinfo=None)
    return ts


def read(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k in ("fetched_at", "loaded_at"):
            if k in r:
                r[k] = _naive(r[k])
    return rows


def landing_key(row):
    src, sym, sub = row["indicator_source"], row["indicator_symbol"], row.get("sub_symbol")
    if src == "FRED":
        return "route", f"fred/{sym}.json"
    if src == "ALPHA_VANTAGE" and sym == "GOLD_SILVER_HISTORY":
        return "route", (None if sub is None else f"alpha_vantage/{sub}_HISTORY.json")
    if src == "ALPHA_VANTAGE":
        return "route", f"alpha_vantage/{sym}.json"
    return None, None


def upsert_indicators(catalog, indicators, observations=()):
    """Returns {(symbol, name): [id, source, unit]} after inserting catalog rows in order."""
    dim = {(r["indicator_symbol"], r["indicator_name"]): [r["indicator_id"], r["indicator_source"], r["indicator_unit"]] for r in indicators}
    top = max([v[0] for v in dim.values()] + [r["indicator_id"] for r in observations], default=0)
    for row in sorted(catalog, key=lambda r: r["catalog_pos"]):
        pair = (row["indicator_symbol"], row["indicator_name"])
        if pair in dim:
            dim[pair][1:] = [row["indicator_source"], row["indicator_unit"]]
        else:
            top += 1
            dim[pair] = [top, row["indicator_source"], row["indicator_unit"]]
    return dim


def ids_by_name(dim):
    out = {}
    for (_, name), (i, _, _) in dim.items():
        out.setdefault(name, []).append(i)
    return out


def documents(payloads):
    return B.distinct_documents([(r["landing_key"], r["body"], r["fetched_at"]) for r in payloads])


def ingest(catalog, payloads, indicators, observations, as_of=AS_OF, ttl=TTL, order="payload"):
    """Returns (report rows, observations dict, dimension)."""
    dim = upsert_indicators(catalog, indicators, observations)
    names = ids_by_name(dim)
    docs = documents(payloads)
    obs = {(r["date"], r["indicator_id"]): r["value"] for r in observations}
    report = []
    for row in sorted(catalog, key=lambda r: r["catalog_pos"]):
        route, key = landing_key(row)
        out = [row["catalog_pos"], row["indicator_name"], "rejected", None, 0]
        if route is None:
            out[3] = "unknown_source"
            report.append(tuple(out))
            continue
        fetches = [f for (k, f) in docs if k == key and f <= as_of]
        if not fetches or not (as_of - max(fetches)) < ttl:
            out[3] = "no_payload"
            report.append(tuple(out))
            continue
        fetched = max(fetches)
        doc = B.parse(key, docs[(key, fetched)])
        if doc["reason"]:
            out[3] = doc["reason"]
            report.append(tuple(out))
            continue
        ids = names.get(row["indicator_name"], [])
        if len(ids) != 1:
            out[3] = "ambiguous_name"
            report.append(tuple(out))
            continue
        values = B.clean(doc, order)
        if not values:
            out[2] = "empty"
        else:
            out[2], out[4] = "loaded", len(values)
            for day, v in values.items():
                obs[(day, ids[0])] = v
        report.append(tuple(out))
    return report, obs, dim


def replay(catalog, payloads, indicators, observations, as_of=None):
    """Apply every counted document in fetch order (then catalog order)."""
    dim = upsert_indicators(catalog, indicators, observations)
    names = ids_by_name(dim)
    obs = {(r["date"], r["indicator_id"]): r["value"] for r in observations}
    targets = {}
    for row in catalog:
        route, key = landing_key(row)
        ids = names.get(row["indicator_name"], [])
        if route and key and len(ids) == 1:
            targets.setdefault(key, []).append((row["catalog_pos"], ids[0]))
    steps = []
    for (key, fetched), body in documents(payloads).items():
        if key in targets:
            doc = B.parse(key, body)
            if doc["reason"] is None:
                values = B.clean(doc)
                for pos, i in targets[key]:
                    steps.append((fetched, pos, i, values))
    for fetched, pos, i, values in sorted(steps, key=lambda s: (s[0], s[1])):
        for day, v in values.items():
            obs[(day, i)] = v
    return obs, dim


def finite(v):
    return v is not None and not math.isnan(v)


def stored(v):
    """(decimal, overflow) as the store would keep a staged double."""
    if v is None or math.isnan(v):
        return None, False
    if B.overflow(v):
        return None, True
    return B.rounded(v), False


def apply_batches(staged, indicators, observations):
    names = {}
    for r in indicators:
        names.setdefault(r["indicator_name"], []).append(r["indicator_id"])
    obs = {(r["date"], r["indicator_id"]): r["value"] for r in observations}
    rows = {(r["batch_id"], r["indicator_name"], r["pos"]): r for r in staged}
    batches = sorted({(r["loaded_at"], r["batch_id"]) for r in rows.values()})
    for loaded_at, batch in batches:
        groups = {}
        for r in rows.values():
            if r["batch_id"] == batch:
                groups.setdefault(r["indicator_name"], []).append(r)
        for name, group in groups.items():
            ids = names.get(name, [])
            if len(ids) != 1:
                continue
            if any(r["date"] is None or not finite(r["value"]) or stored(r["value"])[1] for r in group):
                continue
            for r in sorted(group, key=lambda r: r["pos"]):
                obs[(r["date"], ids[0])] = stored(r["value"])[0]
    return obs


def as_rows(obs: dict):
    return [(d, i, Decimal(v) if v is not None else None) for (d, i), v in obs.items()]
