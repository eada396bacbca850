"""Profiles of the stored series: coverage, recency, gaps, bases and integrity.

Every profile aggregates the fact table per series before touching the
dimension, so the join sees one row per series rather than one per value, and
all aggregates combine map-side (a series with a large share of the rows does
not land in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import month_end, quarter_end, year_end
from almanac.operators.correlation import pairwise_correlations
from almanac.operators.ordering import with_global_position
from almanac.operators.resample import gap_periods
from almanac.sources.tables import read_table


def period_ends(observations: DataFrame) -> DataFrame:
    """Each distinct observation date with its month, quarter and year end."""
    dates = observations.select("date").distinct()
    return dates.select(
        "date",
        month_end(F.col("date")).alias("month_end"),
        quarter_end(F.col("date")).alias("quarter_end"),
        year_end(F.col("date")).alias("year_end"),
    )


def last_observations(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Latest date and its value per series that has a dimension row."""
    latest = observations.groupBy("indicator_id").agg(
        F.max("date").alias("last_date"),
        F.max_by("value", "date").alias("last_value"),
    )
    return latest.join(indicators.select("indicator_id", "indicator_name"), "indicator_id", "inner").select(
        "indicator_id", "indicator_name", "last_date", "last_value"
    )


def coverage(observations: DataFrame) -> DataFrame:
    """Span, row count, months spanned and empty months per series id."""
    per_month = observations.groupBy("indicator_id", F.trunc("date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
    )
    per_series = per_month.groupBy("indicator_id").agg(
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("_filled"),
    )
    months = (
        F.months_between(F.trunc("last_date", "month"), F.trunc("first_date", "month")).cast("long") + F.lit(1)
    )
    return per_series.select(
        "indicator_id",
        "first_date",
        "last_date",
        F.col("rows").cast("long").alias("rows"),
        months.alias("months"),
        (months - F.col("_filled")).alias("empty_months"),
    )


def empty_months(observations: DataFrame) -> DataFrame:
    """Months strictly inside each series' history that hold no observation."""
    return gap_periods(observations, "monthly", ["indicator_id"])


def zero_bases(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Series names whose first value (earliest date, ties by symbol) is zero,
    which makes a base-100 view over them fail."""
    firsts = observations.groupBy("indicator_id").agg(
        F.min("date").alias("first_date"),
        F.min_by("value", "date").alias("first_value"),
    )
    named = firsts.join(indicators.select("indicator_id", "indicator_symbol", "indicator_name"), "indicator_id")
    first_row = F.min_by(
        F.struct("first_date", "indicator_symbol", "first_value"), F.struct("first_date", "indicator_symbol")
    )
    per_name = named.groupBy("indicator_name").agg(first_row.alias("_first"))
    return per_name.where(F.col("_first.first_value") == 0).select(
        "indicator_name",
        F.col("_first.first_date").alias("first_date"),
        F.col("_first.indicator_symbol").alias("indicator_symbol"),
    )


def correlations(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Pearson's coefficient of the quarterly percentage changes of every two series with changes in at
    least two common quarters: ``indicator_id_a, indicator_id_b, quarters, correlation``.

    Series shrink to one value a quarter before they meet, so the pairs do not grow with how often a series is
    observed. Changes are divided as decimals: equal ones stay equal, and a series that always changes by
    the same rate has no correlation (null) instead of one made of rounding errors."""
    quarter = (F.year("date") * 4 + F.quarter("date")).alias("quarter")
    closes = observations.groupBy("indicator_id", quarter).agg(F.max_by("value", "date").alias("value"))
    closes = closes.join(indicators.select("indicator_id"), "indicator_id", "left_semi")
    before = closes.select("indicator_id", (F.col("quarter") + 1).alias("quarter"), F.col("value").alias("_before"))
    changes = closes.join(before.where("_before != 0"), ["indicator_id", "quarter"]).select(
        F.col("indicator_id").alias("id"), F.col("quarter").alias("period"), ((F.col("value") / F.col("_before") - 1) * 100).cast("double").alias("value")
    )
    found = pairwise_correlations(changes)
    return found.select(F.col("a").alias("indicator_id_a"), F.col("b").alias("indicator_id_b"), F.col("periods").alias("quarters"), "correlation")


def orphans(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Observations whose series id is null or has no dimension row."""
    return observations.join(indicators.select("indicator_id"), "indicator_id", "left_anti").select(
        "date", "indicator_id", "value"
    )


def indicator_listing(indicators: DataFrame) -> DataFrame:
    """All series with their 1-based position by name (binary order), ties by id."""
    listed = with_global_position(indicators, ["indicator_name", "indicator_id"], "list_pos")
    return listed.select(
        "list_pos", "indicator_id", "indicator_symbol", "indicator_name", "indicator_source", "indicator_unit"
    )


def period_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, quarter and year end of every stored observation date."""
    return period_ends(read_table(spark, tables_dir, "observations"))


def series_last_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored date and value per series."""
    return last_observations(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "indicators"))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, rows and empty months per stored series id, orphans included."""
    return coverage(read_table(spark, tables_dir, "observations"))


def resample_gap_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty months inside each stored series' history."""
    return empty_months(read_table(spark, tables_dir, "observations"))


def zero_base_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose first stored value is zero."""
    return zero_bases(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "indicators"))


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations without a dimension row."""
    return orphans(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "indicators"))


def list_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series ordered by name, with its list position."""
    return indicator_listing(read_table(spark, tables_dir, "indicators"))


def series_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the quarterly changes of every two stored series move together."""
    return correlations(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "indicators"))
