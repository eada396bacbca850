"""Staged batches, the dimension merge and the ingest jobs against the
sequential statement of the rules, on sf0.01, the dirty table set and sf0.1."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from almanac.plans import loading
from almanac.sources.tables import read_table
from tests import brute_loading as L
from tests.helpers import assert_same_rows, spark_rows

OBS_COLS = ["date", "indicator_id", "value"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def test_dedupe_last_wins(spark, tables):
    staged = L.read(tables, "staged_observations")
    best = {}
    for r in staged:
        if r["date"] is None:
            continue
        key = (r["batch_id"], r["indicator_name"], r["date"])
        if key not in best or best[key]["pos"] < r["pos"]:
            best[key] = r
    expected = [(k[0], k[1], k[2], r["pos"], r["value"]) for k, r in best.items()]
    cols = ["batch_id", "indicator_name", "date", "pos", "value"]
    assert_same_rows(spark_rows(loading.dedupe_last_wins(spark, tables)), frame(expected, cols))


def test_check_constraints(spark, tables):
    groups = {}
    for r in L.read(tables, "staged_observations"):
        groups.setdefault((r["batch_id"], r["indicator_name"]), []).append(r)
    expected = []
    for (b, n), rows in groups.items():
        null_dates = sum(r["date"] is None for r in rows)
        null_values = sum(not L.finite(r["value"]) for r in rows)
        dates = {r["date"] for r in rows if r["date"] is not None}
        oor = sum(L.stored(r["value"])[1] for r in rows)
        expected.append((b, n, len(rows), null_dates, null_values, len(rows) - null_dates - len(dates), oor, null_dates == 0 and null_values == 0 and oor == 0))
    cols = ["batch_id", "indicator_name", "rows", "null_dates", "null_values", "duplicate_dates", "out_of_range", "passed"]
    assert_same_rows(spark_rows(loading.check_constraints(spark, tables)), frame(expected, cols))


def test_quantize_value(spark, tables):
    rows = {(r["batch_id"], r["indicator_name"], r["pos"]): r["value"] for r in L.read(tables, "staged_observations")}
    expected = [(k[0], k[1], k[2], *L.stored(v)) for k, v in rows.items()]
    cols = ["batch_id", "indicator_name", "pos", "stored_value", "overflow"]
    assert_same_rows(spark_rows(loading.quantize_value(spark, tables)), frame(expected, cols))


def test_resolve_indicator_ids(spark, tables):
    counts = {}
    for r in L.read(tables, "staged_observations"):
        counts[r["indicator_name"]] = counts.get(r["indicator_name"], 0) + 1
    ids = {}
    for r in L.read(tables, "indicators"):
        ids.setdefault(r["indicator_name"], []).append(r["indicator_id"])
    expected = []
    for name, n in counts.items():
        m = ids.get(name, [])
        status = "resolved" if len(m) == 1 else ("unknown_indicator" if not m else "ambiguous_name")
        expected.append((name, len(m), status, m[0] if len(m) == 1 else None, n))
    cols = ["indicator_name", "matches", "status", "indicator_id", "staged_rows"]
    assert_same_rows(spark_rows(loading.resolve_indicator_ids(spark, tables)), frame(expected, cols))


def test_upsert_observations(spark, tables):
    expected = L.apply_batches(
        L.read(tables, "staged_observations"), L.read(tables, "indicators"), L.read(tables, "observations")
    )
    assert_same_rows(spark_rows(loading.upsert_observations(spark, tables)), frame(L.as_rows(expected), OBS_COLS))


def _dimension_rows(dim):
    return [(v[0], k[0], k[1], v[1], v[2]) for k, v in dim.items()]


DIM_COLS = ["indicator_id", "indicator_symbol", "indicator_name", "indicator_source", "indicator_unit"]


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_upsert_indicators_adds_pairs_in_catalog_order(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    dim = L.upsert_indicators(*(L.read(tables, name) for name in ("series_catalog", "indicators", "observations")))
    assert_same_rows(spark_rows(loading.upsert_indicators(spark, tables)), frame(_dimension_rows(dim), DIM_COLS))
    before = {(r["indicator_symbol"], r["indicator_name"]) for r in L.read(tables, "indicators")}
    new = sorted((v[0], k) for k, v in dim.items() if k not in before)
    actual = spark_rows(loading.assign_indicator_ids(spark, tables))
    got = sorted((int(r.indicator_id), (r.indicator_symbol, r.indicator_name)) for r in actual.itertuples())
    assert got == new and len(new) > 0


def test_staged_load_report(spark, tables):
    staged = L.read(tables, "staged_observations")
    names = {}
    for r in L.read(tables, "indicators"):
        names.setdefault(r["indicator_name"], []).append(r["indicator_id"])
    groups = {}
    for r in staged:
        groups.setdefault((r["batch_id"], r["indicator_name"]), []).append(r)
    expected = []
    for (b, n), rows in groups.items():
        m = len(names.get(n, []))
        reason = (
            "unknown_indicator" if m == 0 else "ambiguous_name" if m > 1
            else "null_date" if any(r["date"] is None for r in rows)
            else "missing_value" if any(not L.finite(r["value"]) for r in rows)
            else "out_of_range" if any(L.stored(r["value"])[1] for r in rows)
            else None
        )
        written = len({r["date"] for r in rows}) if reason is None else 0
        expected.append((b, n, "applied" if reason is None else "rejected", reason, written))
    cols = ["batch_id", "indicator_name", "status", "reason", "rows_written"]
    assert_same_rows(spark_rows(loading.staged_load_report(spark, tables)), frame(expected, cols))


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_catalog_name_conflicts(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    catalog = L.read(tables, "series_catalog")
    dim = L.upsert_indicators(catalog, L.read(tables, "indicators"))
    by_name = {}
    for (symbol, name), _ in dim.items():
        by_name.setdefault(name, []).append(symbol)
    rows = [(n, len(s), sorted(s), sum(r["indicator_name"] == n for r in catalog)) for n, s in by_name.items() if len(s) > 1]
    got = spark_rows(loading.catalog_name_conflicts(spark, tables))
    got_rows = sorted((r.indicator_name, r.series, list(r.symbols), r.catalog_rows) for r in got.itertuples())
    assert got_rows == sorted(rows) and rows
