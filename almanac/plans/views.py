"""Chart views over the store: filter, resample, transform, label.

The order is fixed and changes results: rows are filtered to the date range
and the chosen series first, then resampled, then rebased or differenced, so
a base-100 series starts at 100 on its first point inside the range and the
first percentage change never looks before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import check_interval
from almanac.functions.labels import series_label, value_text
from almanac.operators.resample import resample_last
from almanac.operators.transforms import base_100, pct_change
from almanac.sources.tables import read_table

SERIES_KEYS = ["indicator_symbol", "indicator_name", "indicator_unit"]
SERIES_ORDER = ["date", "indicator_symbol"]
VIEW_COLUMNS = ["date", *SERIES_KEYS, "value"]
TRANSFORMATIONS = ("absolute", "base100", "pct_change")
DISPLAY_UNITS = {"base100": "Base 100 index", "pct_change": "% Change"}
OUTPUT_COLUMN = {"base100": "base_100_value", "pct_change": "pct_change_value"}

# Default chart range: 2010 through the end of 2026.
VIEW_START = dt.date(2010, 1, 1)
VIEW_END = dt.date(2026, 12, 31)


def observations_in_range(
    observations: DataFrame,
    indicators: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str | None,
    indicator_ids: Iterable[int] | DataFrame | None = None,
) -> DataFrame:
    """Stored values of the chosen series between ``start`` and ``end`` inclusive,
    joined to their symbol, name and unit. Orphan observations drop out.

    ``indicator_ids`` may be a list (an empty list selects nothing), a
    DataFrame with an ``indicator_id`` column, or None for every series. The
    date and id predicates sit on the fact scan, so they reach Parquet."""
    obs = observations
    if start is not None:
        obs = obs.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        obs = obs.where(F.col("date") <= F.lit(end).cast("date"))
    if isinstance(indicator_ids, DataFrame):
        obs = obs.join(indicator_ids.select("indicator_id").distinct(), "indicator_id", "left_semi")
    elif indicator_ids is not None:
        obs = obs.where(F.col("indicator_id").isin([int(i) for i in indicator_ids]))
    dim = indicators.select("indicator_id", *SERIES_KEYS)
    return obs.join(dim, "indicator_id", "inner").select(*VIEW_COLUMNS)


def series_view(
    observations: DataFrame,
    indicators: DataFrame,
    start: dt.date | str | None = VIEW_START,
    end: dt.date | str | None = VIEW_END,
    interval: str = "daily",
    transformation: str = "absolute",
    indicator_ids: Iterable[int] | DataFrame | None = None,
    fill_gaps: bool = False,
    on_zero: str = "error",
) -> DataFrame:
    """One chart's data: ``date, indicator_symbol, indicator_name, indicator_unit,
    value, display_unit`` plus ``base_100_value`` or ``pct_change_value``.

    ``interval`` is daily (as stored), monthly, quarterly or yearly (last value
    per calendar period, null rows for empty periods). ``transformation`` is
    absolute, base100 or pct_change; ``fill_gaps`` pads empty periods with the
    last value before computing percentage change."""
    interval = check_interval(interval)
    if transformation not in TRANSFORMATIONS:
        raise ValueError(f"transformation must be one of {TRANSFORMATIONS}")
    rows = resample_last(observations_in_range(observations, indicators, start, end, indicator_ids), interval, SERIES_KEYS)
    # Daily series can be long; split them by year so no series is one task.
    split = F.year("date") if interval == "daily" else None
    if transformation == "base100":
        rows = base_100(rows, on_zero=on_zero)
    elif transformation == "pct_change":
        rows = pct_change(rows, fill_gaps=fill_gaps, split_by=split)
    display = F.lit(DISPLAY_UNITS[transformation]) if transformation in DISPLAY_UNITS else F.col("indicator_unit")
    columns = [*VIEW_COLUMNS, display.alias("display_unit")]
    if transformation in OUTPUT_COLUMN:
        columns.append(OUTPUT_COLUMN[transformation])
    return rows.select(*columns)


def unit_summary(view_rows: DataFrame) -> DataFrame:
    """One row: how many distinct units the rows carry, whether they mix
    units, and the value-axis label (the single unit, else ``Value``)."""
    units = view_rows.select("indicator_unit").distinct()
    return units.agg(
        F.count("indicator_unit").alias("unit_count"),
        F.min("indicator_unit").alias("_unit"),
    ).select(
        "unit_count",
        (F.col("unit_count") > 1).alias("mixed_units"),
        F.when(F.col("unit_count") == 1, F.col("_unit")).otherwise(F.lit("Value")).alias("axis_label"),
    )


def series_labels(view_rows: DataFrame) -> DataFrame:
    """Legend and tooltip text for absolute-value rows."""
    return view_rows.select(
        "date",
        "indicator_symbol",
        "indicator_name",
        series_label(F.col("indicator_name"), F.col("indicator_unit")).alias("series_label"),
        value_text(F.col("value"), F.col("indicator_unit")).alias("value_text"),
    )


def _view(spark: SparkSession, tables_dir: str, interval: str, transformation: str, fill_gaps: bool = False) -> DataFrame:
    return series_view(
        read_table(spark, tables_dir, "observations"),
        read_table(spark, tables_dir, "indicators"),
        interval=interval,
        transformation=transformation,
        fill_gaps=fill_gaps,
    )


def view_daily_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on, as stored, absolute values."""
    return _view(spark, tables_dir, "daily", "absolute")


def view_daily_base100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on, as stored, rebased to 100 at its first point."""
    return _view(spark, tables_dir, "daily", "base100")


def view_daily_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on, as stored, percentage change from the previous point."""
    return _view(spark, tables_dir, "daily", "pct_change")


def view_monthly_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each month's close, absolute values."""
    return _view(spark, tables_dir, "monthly", "absolute")


def view_monthly_base100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each month's close, rebased to 100."""
    return _view(spark, tables_dir, "monthly", "base100")


def view_monthly_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each month's close, percentage change."""
    return _view(spark, tables_dir, "monthly", "pct_change")


def view_monthly_pct_change_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly percentage change with empty months padded by the last value."""
    return _view(spark, tables_dir, "monthly", "pct_change", fill_gaps=True)


def view_quarterly_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each quarter's close, absolute values."""
    return _view(spark, tables_dir, "quarterly", "absolute")


def view_quarterly_base100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each quarter's close, rebased to 100."""
    return _view(spark, tables_dir, "quarterly", "base100")


def view_quarterly_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each quarter's close, percentage change."""
    return _view(spark, tables_dir, "quarterly", "pct_change")


def view_quarterly_pct_change_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly percentage change with empty quarters padded by the last value."""
    return _view(spark, tables_dir, "quarterly", "pct_change", fill_gaps=True)


def view_yearly_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each year's close, absolute values."""
    return _view(spark, tables_dir, "yearly", "absolute")


def view_yearly_base100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each year's close, rebased to 100."""
    return _view(spark, tables_dir, "yearly", "base100")


def view_yearly_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series from 2010 on at each year's close, percentage change."""
    return _view(spark, tables_dir, "yearly", "pct_change")


def view_yearly_pct_change_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly percentage change with empty years padded by the last value."""
    return _view(spark, tables_dir, "yearly", "pct_change", fill_gaps=True)


def all_series_monthly_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end values and monthly percentage change of every series over its
    whole history (no date filter)."""
    view = series_view(
        read_table(spark, tables_dir, "observations"),
        read_table(spark, tables_dir, "indicators"),
        start=None,
        end=None,
        interval="monthly",
        transformation="pct_change",
    )
    return view.drop("display_unit")


def unit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit check and axis label for the default daily absolute view."""
    return unit_summary(_view(spark, tables_dir, "daily", "absolute"))


def series_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for every row of the default daily absolute view."""
    return series_labels(_view(spark, tables_dir, "daily", "absolute"))
