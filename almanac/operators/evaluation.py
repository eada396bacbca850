"""Evaluate computed columns once per row.

Catalyst merges adjacent projections by substituting each column's definition
into the expressions that use it. That is free for plain expressions, but a
lambda that indexes an array column (``element_at(arr, i)`` inside
``transform``) would then recompute the whole array for every element, which
turns linear array work quadratic. Passing the row through a generator
(``inline`` of a one-element array) keeps the columns as computed values:
later projections read them instead of re-deriving them. It adds no shuffle
and no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with every column computed once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
