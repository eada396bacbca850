"""Physical plan checks: no Python in the hot path, filters pushed into the
Parquet scan, and no window that gathers a whole fact table into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from almanac.plans import cleaning, loading, profiles, views

READ_ONLY_JOBS = {
    **{name: getattr(views, name) for name in dir(views) if name.startswith("view_")},
    "all_series_monthly_pct_change": views.all_series_monthly_pct_change,
    "unit_summary": views.unit_summary_job,
    "series_labels": views.series_labels_job,
    "period_end": profiles.period_end,
    "series_last_observation": profiles.series_last_observation,
    "series_coverage": profiles.series_coverage,
    "resample_gap_periods": profiles.resample_gap_periods,
    "zero_base_check": profiles.zero_base_check,
    "orphan_observations": profiles.orphan_observations,
    "normalize_payloads": cleaning.normalize_payloads,
    "forward_fill_by_date": cleaning.forward_fill_by_date,
    "reject_bad_payloads": cleaning.reject_bad_payloads,
    "unnest_payloads": cleaning.unnest_payloads,
    "scan_fred_payloads": cleaning.scan_fred_payloads,
    "payload_freshness": cleaning.payload_freshness,
    "check_constraints": loading.check_constraints,
    "dedupe_last_wins": loading.dedupe_last_wins,
    "resolve_indicator_ids": loading.resolve_indicator_ids,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_no_python_and_no_unpartitioned_window(spark, sf001, name):
    text = plan_text(READ_ONLY_JOBS[name](spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, marker
    # A Window node's arguments are [functions], [partition keys], [order];
    # without partition keys only two groups are printed and one task gets all rows.
    for args in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", text):
        assert bracket_groups(args) == 3, args


def bracket_groups(text: str) -> int:
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def test_window_check_detects_a_single_task_window(spark, sf001):
    from almanac.plans import profiles as listing

    text = plan_text(listing.list_indicators(spark, sf001))
    args = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", text)
    # The listing's only unpartitioned window runs over one row per partition.
    assert args and all(bracket_groups(a) == 2 for a in args)


@pytest.mark.parametrize("name", [n for n in READ_ONLY_JOBS if n.startswith("view_")])
def test_view_date_range_reaches_the_scan(spark, sf001, name):
    text = plan_text(READ_ONLY_JOBS[name](spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert any("GreaterThanOrEqual(date,2010-01-01)" in p and "LessThanOrEqual(date,2026-12-31)" in p for p in pushed)
    assert "ReadSchema: struct<date:date,indicator_id:bigint,value:decimal(15,4)>" in text


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(profiles.series_coverage(spark, sf001))
    assert "ReadSchema: struct<date:date,indicator_id:bigint>" in text
    text = plan_text(cleaning.payload_freshness(spark, sf001))
    assert "ReadSchema: struct<landing_key:string,fetched_at:timestamp>" in text


def test_views_broadcast_the_dimension_by_size(spark, sf001):
    text = plan_text(READ_ONLY_JOBS["view_monthly_absolute"](spark, sf001))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    # The dimension side is the one broadcast: its scan feeds the exchange.
    assert re.search(r"BroadcastExchange[\s\S]*indicators", text)
