"""Chart transformations per series: base-100 rebasing and percentage change.

Both work on any long table of (series key, order columns, value). Series are
ordered by ``order`` (for chart views: date, then symbol, so a name listed
under two symbols still has a total order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.sequential import carry_forward, first_value, previous_value

ZERO_BASE_MESSAGE = "Cannot rebase to 100, because the first value is 0 in series "


def base_100(
    df: DataFrame,
    keys: Sequence[str] = ("indicator_name",),
    order: Sequence[str] = ("date", "indicator_symbol"),
    value_col: str = "value",
    out: str = "base_100_value",
    on_zero: str = "error",
) -> DataFrame:
    """Add ``out = value / first value of the series * 100``.

    A series whose first value is zero cannot be rebased. With
    ``on_zero='error'`` the job fails when it computes such a row (the check
    sits inside ``out`` itself, so it cannot be pruned away); with
    ``on_zero='null'`` those series get nulls. Negative bases are allowed; a
    null value gives null."""
    if on_zero not in ("error", "null"):
        raise ValueError("on_zero must be 'error' or 'null'")
    withbase = first_value(df, keys, order, value_col, "_base")
    base = F.col("_base").cast("double")
    ratio = F.col(value_col).cast("double") / base * F.lit(100.0)
    if on_zero == "error":
        expr = F.when(base == 0, F.raise_error(F.concat(F.lit(ZERO_BASE_MESSAGE), F.concat_ws(", ", *keys)))).otherwise(ratio)
    else:
        expr = F.when(base != 0, ratio)
    return withbase.withColumn(out, expr.cast("double")).drop("_base")


def _change(current: Column, previous: Column) -> Column:
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev != 0, (cur / prev - F.lit(1.0)) * F.lit(100.0))


def pct_change(
    df: DataFrame,
    keys: Sequence[str] = ("indicator_name",),
    order: Sequence[str] = ("date", "indicator_symbol"),
    value_col: str = "value",
    out: str = "pct_change_value",
    fill_gaps: bool = False,
    split_by: Column | None = None,
) -> DataFrame:
    """Add ``out = (value / previous value - 1) * 100`` per series.

    Null on a series' first row, where either value is null, and where the
    previous value is zero. With ``fill_gaps`` each null is first replaced by
    the latest earlier value, so a gap gives 0 and the row after it compares
    with the last real value; ``value_col`` itself is left unchanged.

    ``split_by`` cuts long series into ordered chunks (see
    :mod:`almanac.operators.sequential`)."""
    if fill_gaps:
        filled = carry_forward(df, keys, order, value_col, "_filled", previous_out="_prev", split_by=split_by)
        return filled.withColumn(out, _change(F.col("_filled"), F.col("_prev"))).drop("_filled", "_prev")
    prev = previous_value(df, keys, order, value_col, "_prev", split_by=split_by)
    return prev.withColumn(out, _change(F.col(value_col), F.col("_prev"))).drop("_prev")
