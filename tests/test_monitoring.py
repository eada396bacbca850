"""Document fields, outages, provider calls and chart refreshes, against row-at-a-time statements
of their rules and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from almanac.plans import monitoring, profiles
from almanac.sources.tables import INDICATORS, OBSERVATIONS, PAYLOADS, SERIES_CATALOG, read_table
from tests import brute_cleaning as B
from tests import brute_loading as L

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(frame):
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    rows = [tuple(plain(v) for v in row) for row in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def fields(documents):
    """{(provider, path, type): [documents, occurrences, first, last]} of {(key, fetched_at): body}."""
    found = {}

    def walk(value, path, seen):
        kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        seen[path, kinds.get(type(value), "number")] = seen.get((path, kinds.get(type(value), "number")), 0) + 1
        for name, inner in value.items() if isinstance(value, dict) else ():
            walk(inner, f"{path}.{name}", seen)
        for inner in value if isinstance(value, list) else ():
            walk(inner, f"{path}[]", seen)

    for (key, fetched), body in documents.items():
        seen = {}
        try:
            walk(json.loads(body, parse_constant=B._not_json), "$", seen)
        except ValueError:
            continue
        for (path, kind), times in seen.items():
            row = found.setdefault((key.split("/")[0], path, kind), [0, 0, fetched, fetched])
            row[:] = row[0] + 1, row[1] + times, min(row[2], fetched), max(row[3], fetched)
    return {(*key, *row) for key, row in found.items()}


def test_document_fields(spark, tables):
    assert rows_of(monitoring.document_fields(spark, tables)) == fields(L.documents(L.read(tables, "payloads")))


def test_fields_of_odd_documents(spark):
    # Made-up bodies: nested and empty containers, equal paths at different depths, and text that is not one JSON value.
    bodies = ['{"a.b": 1, "a": {"b": 2.5}}', "[[], {}, [null, true]]", '"text"', "null", '{"a": 1} x', "{}] [", "1, 2", "", "{", '{"\\u0061": "é"}']
    at = [dt.datetime(2026, 12, day + 1, tzinfo=UTC) for day in range(len(bodies))]
    rows = [("odd", body, time) for body, time in zip(bodies, at)]
    found = rows_of(monitoring.fields_of_documents(spark.createDataFrame(rows * 2, PAYLOADS)))
    assert found == fields({(key, time.replace(tzinfo=None)): body for key, body, time in rows})
    assert monitoring.fields_of_documents(spark.createDataFrame([], PAYLOADS)).isEmpty()


def test_provider_calls(spark, tables):
    expected = calls(L.read(tables, "series_catalog"), L.documents(L.read(tables, "payloads")), L.AS_OF, monitoring.DAILY_CALLS)
    assert rows_of(monitoring.plan_provider_calls(spark, tables)) == expected


def calls(catalog, documents, as_of, a_day):
    first = {}
    for row in catalog:
        key = L.landing_key(row)[1]
        if key is not None:
            first[key] = min(row["catalog_pos"], first.get(key, row["catalog_pos"]))
    wanted = []
    for key, pos in first.items():
        verdicts = {f: B.parse(k, body)["reason"] for (k, f), body in documents.items() if k == key and f <= as_of}
        newest = max(verdicts, default=None)
        reason = "missing" if newest is None else "rejected" if verdicts[newest] else "stale" if as_of - newest >= L.TTL else None
        if reason:
            accepted = max((f for f, bad in verdicts.items() if not bad), default=None)
            wanted.append((accepted or dt.datetime.min, pos, key, reason, accepted))
    found, metered = set(), 0
    for _, _, key, reason, accepted in sorted(wanted, key=lambda w: w[:2]):
        day = 0
        if key.startswith("alpha_vantage/"):
            day, metered = metered // a_day, metered + 1
        found.add((key, reason, accepted, as_of.date() + dt.timedelta(day)))
    return found


def test_calls_spread_over_days(spark):
    catalog = [(i, f"S{i}", f"N{i}", "FRED" if i % 4 == 0 else "ALPHA_VANTAGE", "u", None) for i in range(12)] + [(99, "S1", "N1", "ALPHA_VANTAGE", "u", None)]
    good = '{"data": [{"date": "2024-01-01", "value": "1"}]}'
    as_of = dt.datetime(2026, 12, 20, tzinfo=UTC)
    payloads = [(f"alpha_vantage/S{i}.json", body, as_of - dt.timedelta(days)) for i, body, days in
                [(1, good, 3), (1, "{", 0), (2, good, 1), (3, good, 5), (5, good, 0), (6, "{", 2), (7, good, -1)]]
    frames = spark.createDataFrame(catalog, SERIES_CATALOG), spark.createDataFrame(payloads, PAYLOADS)
    documents = {(key, time.replace(tzinfo=None)): body for key, body, time in payloads}
    expected = calls([dict(zip(SERIES_CATALOG.names, row)) for row in catalog], documents, as_of.replace(tzinfo=None), 3)
    assert rows_of(monitoring.provider_calls(*frames, as_of, daily_calls=3)) == expected


def test_correlation_of_steady_growth_is_null(spark):
    quarters = [dt.date(2020 + q // 4, 1 + q % 4 * 3, 5) for q in range(4)]
    series = {1: ["1", "1.1", "1.21", "1.331"], 2: ["1", "2", "3", "5"], 3: ["10", "20", "30", "50"], 4: ["0", "2", "1", "-1"]}
    rows = [(day, i, Decimal(v)) for i, values in series.items() for day, v in zip(quarters, values)] + [(quarters[0], 9, Decimal(1))]
    indicators = spark.createDataFrame([(i, "S", "N", "FRED", "u") for i in series], INDICATORS)
    found = {(r[0], r[1]): (r[2], r[3]) for r in profiles.correlations(spark.createDataFrame(rows, OBSERVATIONS), indicators).collect()}
    assert {pair: value[0] for pair, value in found.items()} == {(1, 2): 3, (1, 3): 3, (1, 4): 2, (2, 3): 3, (2, 4): 2, (3, 4): 2}
    assert found[1, 2][1] is None and found[1, 4][1] is None
    assert found[2, 3][1] == pytest.approx(1)
