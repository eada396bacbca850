"""Saved dashboard charts, all drawn in one job.

Each chart has its own series, date range, interval and transformation. A chart is one more part
of the series key, so charts cannot affect each other, and one that fails leaves the others alone. The
observations are read twice, for charts of daily values and for resampled ones, however many charts there
are. Their points are written once, and all transformations start from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import INTERVALS
from almanac.operators.resample import resample_each
from almanac.operators.sequential import first_value
from almanac.operators.transforms import base_100, pct_change
from almanac.plans.ingest import run_ingest, store_from_tables
from almanac.plans.views import DISPLAY_UNITS, SERIES_KEYS
from almanac.session import new_work_folder, remove_work_table
from almanac.sources.store import SeriesStore
from almanac.sources.tables import read_table

TRANSFORMATIONS = {"Absolute values": "absolute", "Base 100": "base100", "Percentage change": "pct_change"}

_SERIES = ["chart_id", "indicator_name"]
_ORDER = ["date", "indicator_symbol"]


def chart_points(charts: DataFrame, chosen: DataFrame, observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Resampled values of every chart with known options: the chart's id and transformation, the
    series' symbol, name and unit, date and value."""
    known = charts.where(F.col("resample_interval").isin([i.capitalize() for i in INTERVALS]))
    known = known.where(F.col("transformation").isin(list(TRANSFORMATIONS)))
    series = chosen.distinct().join(known, "chart_id").join(indicators.select("indicator_id", *SERIES_KEYS), "indicator_id")
    points = observations.join(series, "indicator_id").where("date between start_date and end_date")
    keys = ["chart_id", "transformation", *SERIES_KEYS]
    daily = points.where("resample_interval = 'Daily'").select(*keys, "date", "value")
    resampled = resample_each(points, "resample_interval", [*keys, "resample_interval"])
    return daily.unionByName(resampled.select(*keys, "date", "value"))


def zero_base_charts(points: DataFrame) -> DataFrame:
    """(chart_id, indicator_name, date): the Base 100 charts that fail, with each series whose first
    value is zero and the date of that value."""
    based = first_value(points.where("transformation = 'Base 100'"), _SERIES, _ORDER, "value", "_base")
    return based.where("_base = 0").groupBy(*_SERIES).agg(F.min("date").alias("date"))


def draw_charts(points: DataFrame) -> DataFrame:
    """The rows of every chart, with the number to draw in ``chart_value``. Charts that
    ``zero_base_charts`` reports have none."""
    columns = ["chart_id", "date", *SERIES_KEYS, "value"]

    def drawn(label: str, rows: DataFrame, value: str) -> DataFrame:
        unit = DISPLAY_UNITS.get(TRANSFORMATIONS[label])
        display = F.lit(unit) if unit else F.col("indicator_unit")
        return rows.select(*columns, display.alias("display_unit"), F.col(value).cast("double").alias("chart_value"))

    by_label = {label: points.where(F.col("transformation") == label) for label in TRANSFORMATIONS}
    based = by_label["Base 100"].join(zero_base_charts(points).select("chart_id").distinct(), "chart_id", "left_anti")
    changed = pct_change(by_label["Percentage change"], _SERIES, _ORDER, split_by=F.year("date"))
    return (
        drawn("Absolute values", by_label["Absolute values"], "value")
        .unionByName(drawn("Base 100", base_100(based, _SERIES, _ORDER, on_zero="null"), "base_100_value"))
        .unionByName(drawn("Percentage change", changed, "pct_change_value"))
    )


def chart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Points that two drawings of the same charts do not share: ``added``, ``removed`` or ``changed``, with
    both values. Values that differ by at most one part in 1e9 are equal."""
    keys = ["chart_id", "date", "indicator_symbol", "indicator_name"]

    def side(drawn: DataFrame, name: str) -> DataFrame:
        return drawn.select(*keys, F.col("display_unit").alias(f"{name}_unit"), F.col("chart_value").alias(f"{name}_value"), F.lit(True).alias(name))

    old, new = F.col("old_value"), F.col("new_value")
    apart = (F.abs(new - old) > F.greatest(F.abs(old), F.abs(new)) * 1e-9) | (old.isNull() != new.isNull())
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(apart | ~F.col("old_unit").eqNullSafe(F.col("new_unit")), F.lit("changed"))
    )
    both = side(before, "old").join(side(after, "new"), keys, "full")
    return both.select(*keys, change.alias("change"), "old_value", "new_value").where("change is not null")


def refresh_charts(store: SeriesStore, charts: DataFrame, chosen: DataFrame, catalog: DataFrame, payloads: DataFrame, folder: str) -> DataFrame:
    """Run the nightly ingest, draw every chart again into ``{folder}/charts``, and return what changed.

    The drawing from before is written first, from the store as it was. Series that the ingest adds take no part."""
    spark = store.spark
    stored = store.indicators().select("indicator_id")
    chosen = chosen.join(stored, "indicator_id", "left_semi")

    def draw(name: str) -> DataFrame:
        chart_points(charts, chosen, store.observations(), store.indicators()).write.parquet(f"{folder}/{name}-points")
        draw_charts(spark.read.parquet(f"{folder}/{name}-points")).write.parquet(f"{folder}/{name}")
        remove_work_table(spark, f"{folder}/{name}-points")
        return spark.read.parquet(f"{folder}/{name}")

    before = draw("charts-before")
    run_ingest(spark, store, catalog, payloads)
    return chart_changes(before, draw("charts"))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("saved_charts", "saved_chart_series", "observations", "indicators")
    path = f"{new_work_folder(spark, 'charts')}/points"
    chart_points(*(read_table(spark, tables_dir, name) for name in names)).write.parquet(path)
    return spark.read.parquet(path)


def view_selected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved chart as its user set it."""
    return draw_charts(_points(spark, tables_dir))


def failed_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved Base 100 charts that cannot be drawn, with the series whose first value is zero."""
    return zero_base_charts(_points(spark, tables_dir))


def refresh_saved_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of saved charts that the nightly ingest changes, adds or removes, in a copy of the stored tables."""
    names = ("saved_charts", "saved_chart_series", "series_catalog", "payloads")
    tables = (read_table(spark, tables_dir, name) for name in names)
    return refresh_charts(store_from_tables(spark, tables_dir), *tables, new_work_folder(spark, "chart-refresh"))
