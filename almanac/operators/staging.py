"""Staged load batches: cleaned rows waiting to be merged into the store.

Rows are ``(batch_id, loaded_at, indicator_name, pos, date, value)``; ``pos``
is the row's position within its batch and series, so within a batch and
series the row written last wins. Values are doubles and may be null, NaN,
infinite or too large for the store. Series names are compared exactly (case,
white space and code points all matter).

All aggregates here combine map-side, so a name holding a large share of the
rows does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import is_missing, is_overflow, quantize

GROUP = ["batch_id", "indicator_name"]


def dedupe_last_wins(staged: DataFrame) -> DataFrame:
    """One row per (batch, name, date): the greatest ``pos``; rows without a
    date are dropped and identical repeated rows count once. Values are kept
    as they are (null, NaN and infinities included)."""
    return (
        staged.where(F.col("date").isNotNull())
        .groupBy(*GROUP, "date")
        .agg(F.max("pos").alias("pos"), F.max_by("value", "pos").alias("value"))
        .select(*GROUP, "date", "pos", "value")
    )


def constraint_report(staged: DataFrame) -> DataFrame:
    """Per (batch, name): row count, rows without a date, missing values (null
    or NaN), repeated dates beyond the first, values the store cannot hold,
    and ``passed`` (no missing date, missing value or out-of-range value;
    repeated dates alone do not fail a group)."""
    per_date = staged.groupBy(*GROUP, "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_missing(F.col("value"))).alias("_missing"),
        F.count_if(is_overflow(F.col("value"))).alias("_overflow"),
    )
    per_group = per_date.groupBy(*GROUP).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_dates"),
        F.sum("_missing").cast("long").alias("null_values"),
        F.count_if(F.col("date").isNotNull()).alias("_dates"),
        F.sum("_overflow").cast("long").alias("out_of_range"),
    )
    return per_group.select(
        *GROUP,
        "rows",
        "null_dates",
        "null_values",
        (F.col("rows") - F.col("null_dates") - F.col("_dates")).alias("duplicate_dates"),
        "out_of_range",
        ((F.col("null_dates") == 0) & (F.col("null_values") == 0) & (F.col("out_of_range") == 0)).alias("passed"),
    )


def quantized(staged: DataFrame) -> DataFrame:
    """Per distinct staged row: the value as the store keeps it (four places,
    half away from zero) and whether it overflows the store."""
    rows = staged.select(*GROUP, "pos", "value").distinct()
    return rows.select(
        *GROUP,
        "pos",
        quantize(F.col("value")).alias("stored_value"),
        is_overflow(F.col("value")).alias("overflow"),
    )


def name_matches(indicators: DataFrame) -> DataFrame:
    """Per stored name: how many series carry it, and the id when exactly one."""
    return indicators.groupBy("indicator_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("indicator_id").alias("_id"),
    ).select(
        "indicator_name",
        "matches",
        F.when(F.col("matches") == 1, F.col("_id")).alias("indicator_id"),
    )


def resolution_status(matches: Column) -> Column:
    return (
        F.when(matches == 1, F.lit("resolved"))
        .when(matches == 0, F.lit("unknown_indicator"))
        .otherwise(F.lit("ambiguous_name"))
    )


def resolve_names(staged: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per distinct staged name: matching stored series, status and id."""
    names = staged.groupBy("indicator_name").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = names.join(name_matches(indicators), "indicator_name", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return joined.select(
        "indicator_name",
        matches.alias("matches"),
        resolution_status(matches).alias("status"),
        "indicator_id",
        F.col("staged_rows").cast("long").alias("staged_rows"),
    )


def accepted_rows(staged: DataFrame, indicators: DataFrame) -> DataFrame:
    """Rows of every (batch, name) group that passes: a name matching exactly
    one series, no missing date or value and nothing out of range. One row per
    (batch, id, date), the greatest ``pos``; values rounded for the store.

    Output: ``batch_id, loaded_at, indicator_id, date, pos, value``."""
    report = constraint_report(staged).where("passed").select(*GROUP)
    ids = name_matches(indicators).where(F.col("matches") == 1).select("indicator_name", "indicator_id")
    groups = report.join(ids, "indicator_name", "inner")
    rows = staged.join(groups, GROUP, "inner")
    return (
        rows.groupBy("batch_id", "indicator_id", "date")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.max("pos").alias("pos"),
            F.max_by("value", "pos").alias("value"),
        )
        .select("batch_id", "loaded_at", "indicator_id", "date", "pos", quantize(F.col("value")).alias("value"))
    )


def load_report(staged: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per (batch, name): ``applied`` or ``rejected``, the first rule the group
    breaks (``unknown_indicator``, ``ambiguous_name``, ``null_date``,
    ``missing_value``, ``out_of_range``) and the dates it writes when applied."""
    checks = constraint_report(staged)
    names = name_matches(indicators).select("indicator_name", "matches")
    dates = (
        staged.where(F.col("date").isNotNull())
        .groupBy(*GROUP)
        .agg(F.count_distinct("date").alias("_dates"))
    )
    joined = checks.join(names, "indicator_name", "left").join(dates, GROUP, "left")
    matches = F.coalesce(F.col("matches"), F.lit(0))
    reason = (
        F.when(matches == 0, F.lit("unknown_indicator"))
        .when(matches > 1, F.lit("ambiguous_name"))
        .when(F.col("null_dates") > 0, F.lit("null_date"))
        .when(F.col("null_values") > 0, F.lit("missing_value"))
        .when(F.col("out_of_range") > 0, F.lit("out_of_range"))
    )
    return joined.select(
        *GROUP,
        F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.coalesce(F.col("_dates"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_written"),
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Apply batches in order of (loaded_at, batch_id): per (id, date) the row
    of the latest batch wins. Output: ``date, indicator_id, value, loaded_at``.

    Two hash aggregates with scalar orderings (batch id within one load
    time, then load time) instead of one ordering by a struct, which would
    sort every row."""
    per_load = rows.groupBy("indicator_id", "date", "loaded_at").agg(F.max_by("value", "batch_id").alias("value"))
    latest = per_load.groupBy("indicator_id", "date").agg(
        F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at")
    )
    return latest.select("date", "indicator_id", "value", "loaded_at")
