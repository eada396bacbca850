"""Saved charts: hand-worked cases, and agreement with the single-chart view."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from almanac.plans.charts import chart_points, draw_charts, view_selected_series, zero_base_charts
from almanac.plans.views import series_view
from almanac.sources.tables import INDICATORS, OBSERVATIONS, SAVED_CHART_SERIES, SAVED_CHARTS, read_table


def day(text):
    return dt.date.fromisoformat(text)


def test_range_edges_unselected_series_and_failures(spark):
    charts = [
        (1, day("2020-01-02"), day("2020-01-04"), "Absolute values", "Daily"),
        (2, day("2020-01-01"), day("2020-12-31"), "Base 100", "Daily"),
        (3, day("2020-01-02"), day("2020-12-31"), "Base 100", "Daily"),
        (4, day("2020-01-04"), day("2020-01-02"), "Absolute values", "Daily"),
        (5, day("2020-01-01"), day("2020-12-31"), "absolute values", "Daily"),
        (6, day("2020-01-01"), day("2020-12-31"), "Percentage change", "Monthly"),
        (7, day("2020-01-01"), day("2020-12-31"), "Absolute values", "Daily"),
    ]
    chosen = [(c, 10) for c in range(1, 7)] + [(1, 10), (1, 99), (8, 10), (3, 20)]
    values = [("2020-01-01", 0), ("2020-01-02", 4), ("2020-01-04", 5), ("2020-01-05", 6), ("2020-03-01", 9)]
    observations = [(day(d), 10, Decimal(v)) for d, v in values] + [(day("2020-01-03"), 20, Decimal(2))]
    indicators = [(10, "S", "Name", "FRED", "Percent"), (20, "T", "Other", "FRED", "Index")]
    tables = zip((charts, chosen, observations, indicators), (SAVED_CHARTS, SAVED_CHART_SERIES, OBSERVATIONS, INDICATORS), strict=True)
    points = chart_points(*(spark.createDataFrame(rows, schema) for rows, schema in tables))
    found = {(r.chart_id, str(r.date), r.indicator_name): (r.chart_value, r.display_unit) for r in draw_charts(points).collect()}
    assert found == {
        (1, "2020-01-02", "Name"): (4.0, "Percent"),
        (1, "2020-01-04", "Name"): (5.0, "Percent"),
        (3, "2020-01-02", "Name"): (100.0, "Base 100 index"),
        (3, "2020-01-04", "Name"): (125.0, "Base 100 index"),
        (3, "2020-01-05", "Name"): (150.0, "Base 100 index"),
        (3, "2020-03-01", "Name"): (225.0, "Base 100 index"),
        (3, "2020-01-03", "Other"): (100.0, "Base 100 index"),
        (6, "2020-01-31", "Name"): (None, "% Change"),
        (6, "2020-02-29", "Name"): (None, "% Change"),
        (6, "2020-03-31", "Name"): (None, "% Change"),
    }
    assert [tuple(r) for r in zero_base_charts(points).collect()] == [(2, "Name", day("2020-01-01"))]


def test_each_chart_equals_its_own_view(spark, sf001):
    kinds = {"Absolute values": ("absolute", "value"), "Base 100": ("base100", "base_100_value"), "Percentage change": ("pct_change", "pct_change_value")}
    drawn = view_selected_series(spark, sf001).toPandas()
    observations, indicators = (read_table(spark, sf001, name) for name in ("observations", "indicators"))
    chosen = read_table(spark, sf001, "saved_chart_series").toPandas()
    counts = drawn.groupby("chart_id").size().sort_values()
    charts = {c.chart_id: c for c in read_table(spark, sf001, "saved_charts").collect()}
    for chart_id in counts.index[-6:]:
        chart = charts[chart_id]
        kind, value = kinds[chart.transformation]
        ids = [int(i) for i in chosen[chosen.chart_id == chart_id].indicator_id]
        view = series_view(observations, indicators, chart.start_date, chart.end_date, chart.resample_interval, kind, ids)
        expected = {(r.date, r.indicator_symbol, r.indicator_name): (r.value, None if r[value] is None else float(r[value])) for r in view.collect()}
        own = drawn[drawn.chart_id == chart_id]
        found = {(r.date, r.indicator_symbol, r.indicator_name): (r.value, None if r.chart_value != r.chart_value else r.chart_value) for r in own.itertuples()}
        assert found == expected


def test_observations_are_read_twice_for_all_charts(spark, sf001):
    names = ("saved_charts", "saved_chart_series", "observations", "indicators")
    points = chart_points(*(read_table(spark, sf001, name) for name in names))
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/observations.parquet") == 2
    drawn = view_selected_series(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "/observations.parquet" not in drawn
