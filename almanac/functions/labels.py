"""Display text for chart legends and value tooltips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_label(name: Column, unit: Column) -> Column:
    """``name (unit)``."""
    return F.concat(name, F.lit(" ("), unit, F.lit(")"))


def two_decimals(value: Column) -> Column:
    """Value rounded half away from zero to two places, written with exactly
    two decimals, a leading '-' when negative and no thousands separators."""
    return F.round(value.cast("decimal(38,4)"), 2).cast("decimal(38,2)").cast("string")


def value_text(value: Column, unit: Column) -> Column:
    """``12.35 Percent``: two-decimal value, a space, then the unit."""
    return F.concat(two_decimals(value), F.lit(" "), unit)
