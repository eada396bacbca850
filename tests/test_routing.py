"""Routing, scans and freshness against a plain-Python statement of the routes."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from almanac.plans import cleaning
from tests import brute_loading as L
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def route_of(row):
    src, sym = row["indicator_source"], row["indicator_symbol"]
    if src == "FRED":
        return "fred"
    if src == "ALPHA_VANTAGE":
        return "metal" if sym == "GOLD_SILVER_HISTORY" else "commodity"
    return None


def test_route_requests(spark, tables):
    expected = []
    for row in L.read(tables, "series_catalog"):
        route = route_of(row)
        _, key = L.landing_key(row)
        sym, sub = row["indicator_symbol"], row["sub_symbol"]
        params = None
        if route == "fred":
            params = {"series_id": sym, "file_type": "json", "observation_start": "1776-07-04"}
        elif route == "commodity":
            params = {"function": sym, "interval": "daily", "datatype": "json"}
        elif route == "metal":
            params = {"function": "GOLD_SILVER_HISTORY", "interval": "daily"}
            if sub is not None:
                params["symbol"] = sub
        expected.append((row["catalog_pos"], route, key, params))
    cols = ["catalog_pos", "route", "landing_key", "params"]
    assert_same_rows(spark_rows(cleaning.route_requests(spark, tables)), pd.DataFrame(expected, columns=cols))


@pytest.mark.parametrize("route", ["fred", "commodity", "metal"])
def test_scans(spark, tables, route):
    docs = L.documents(L.read(tables, "payloads"))
    expected = []
    for row in L.read(tables, "series_catalog"):
        _, key = L.landing_key(row)
        if route_of(row) != route or key is None:
            continue
        fetches = [f for (k, f) in docs if k == key]
        if fetches:
            expected.append((row["catalog_pos"], key, max(fetches), docs[(key, max(fetches))]))
    job = {"fred": cleaning.scan_fred_payloads, "commodity": cleaning.scan_commodity_payloads, "metal": cleaning.scan_metal_payloads}[route]
    cols = ["catalog_pos", "landing_key", "fetched_at", "body"]
    assert_same_rows(spark_rows(job(spark, tables)), pd.DataFrame(expected, columns=cols))


def test_payload_freshness(spark, tables):
    docs = L.documents(L.read(tables, "payloads"))
    as_of = dt.datetime(2027, 1, 1)
    expected = []
    for row in L.read(tables, "series_catalog"):
        _, key = L.landing_key(row)
        if key is None:
            continue
        fetches = [f for (k, f) in docs if k == key and f <= as_of]
        if not fetches:
            expected.append((row["catalog_pos"], key, None, None, "missing"))
            continue
        age = (as_of - max(fetches)).total_seconds()
        expected.append((row["catalog_pos"], key, max(fetches), age, "fresh" if age < 86_400 else "stale"))
    cols = ["catalog_pos", "landing_key", "fetched_at", "age_seconds", "freshness"]
    assert_same_rows(spark_rows(cleaning.payload_freshness(spark, tables)), pd.DataFrame(expected, columns=cols))


def test_catalog_source(spark, tables):
    cols = ["catalog_pos", "indicator_symbol", "indicator_name", "indicator_source", "indicator_unit"]
    expected = pd.DataFrame([{c: r[c] for c in cols} for r in L.read(tables, "series_catalog")], columns=cols)
    assert_same_rows(spark_rows(cleaning.catalog_source(spark, tables)), expected)
