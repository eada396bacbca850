"""Calendar resampling: the last value of each month, quarter or year.

Each group and period gives one row labelled with the period's last day and
holding the value at the group's latest date in that period. Periods with no
rows between a group's first and last period give a row with a null value, so
charts show the gap. Labels may fall after the last observed date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import PERIOD_MONTHS, check_interval, period_end_of_start, period_start


def resample_last(
    df: DataFrame,
    interval: str,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = "value",
) -> DataFrame:
    """Resample ``df`` to ``interval`` per ``keys``; ``daily`` returns ``df`` unchanged.

    Output columns: ``keys``, ``date_col`` (period end), ``value_col``.

    The aggregate is combined map-side, so hot series shrink before the
    shuffle; the window that finds gaps then sees one row per period, which is
    bounded by the calendar (12 a year for monthly) however dense the input.
    """
    interval = check_interval(interval)
    if interval == "daily":
        return df.select(*keys, date_col, value_col)
    return _last_per_period(df, period_start(F.col(date_col), interval), F.lit(PERIOD_MONTHS[interval]), keys, date_col, value_col)


def resample_each(
    df: DataFrame,
    interval_col: str,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = "value",
) -> DataFrame:
    """:func:`resample_last` with the interval of each group in ``interval_col``, one of ``keys``: monthly,
    quarterly or yearly, in any case. All groups are resampled in one pass. Rows with another interval drop out."""
    start, step = F.lit(None).cast("date"), F.lit(None).cast("int")
    for interval, months in PERIOD_MONTHS.items():
        chosen = F.lower(interval_col) == interval
        start = F.when(chosen, period_start(F.col(date_col), interval)).otherwise(start)
        step = F.when(chosen, months).otherwise(step)
    return _last_per_period(df.where(step.isNotNull()), start, step, keys, date_col, value_col)


def _last_per_period(
    df: DataFrame, start: Column, step: Column, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """The last value of each period, which begins at ``start`` and lasts ``step`` months, and null
    rows for empty periods. ``step`` may depend on ``keys``."""
    value = F.col(value_col)
    latest = F.max_by(value, F.when(value.isNotNull(), F.col(date_col)))
    periods = df.groupBy(*keys, start.alias("_start")).agg(latest.alias(value_col))
    periods = periods.withColumn("_next", F.lead("_start").over(Window.partitionBy(*keys).orderBy("_start")))
    nxt = F.col("_next")
    first_gap = F.add_months(F.col("_start"), step)
    gaps = F.when(
        nxt.isNotNull() & (first_gap < nxt),
        F.sequence(first_gap, F.add_months(nxt, -step), F.make_interval(F.lit(0), step)),
    ).otherwise(F.array().cast("array<date>"))
    rows = F.concat(
        F.array(F.struct(F.col("_start").alias("s"), value.alias("v"))),
        F.transform(gaps, lambda g: F.struct(g.alias("s"), F.lit(None).cast(df.schema[value_col].dataType).alias("v"))),
    )
    return (
        periods.select(*keys, F.explode(rows).alias("_p"))
        .select(
            *keys,
            F.last_day(F.add_months(F.col("_p.s"), step - 1)).alias(date_col),
            F.col("_p.v").alias(value_col),
        )
    )


def gap_periods(df: DataFrame, interval: str, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Periods strictly between each group's first and last period with no rows.

    Output: ``keys`` and ``date_col`` (the empty period's last day)."""
    interval = check_interval(interval)
    if interval == "daily":
        raise ValueError("gap periods need a calendar interval")
    step = PERIOD_MONTHS[interval]
    starts = df.select(*keys, period_start(F.col(date_col), interval).alias("_start")).distinct()
    nxt = F.lead("_start").over(Window.partitionBy(*keys).orderBy("_start"))
    first_gap = F.add_months(F.col("_start"), step)
    return (
        starts.withColumn("_next", nxt)
        .where(F.col("_next").isNotNull() & (first_gap < F.col("_next")))
        .select(
            *keys,
            F.explode(
                F.sequence(first_gap, F.add_months(F.col("_next"), -step), F.make_interval(F.lit(0), F.lit(step)))
            ).alias("_gap"),
        )
        .select(*keys, period_end_of_start(F.col("_gap"), interval).alias(date_col))
    )
