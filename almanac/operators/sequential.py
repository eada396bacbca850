"""Order-dependent values within a series: previous value, carried value, first value.

A plain window partitioned by series puts every row of a series into one task.
When a series may hold a large share of all rows, these helpers accept a
``split_by`` column that cuts each series into ordered chunks (for instance the
year of the date). Each chunk is processed by its own window, and the one
value that crosses a chunk boundary comes from a small per-chunk summary:

1. a window per (series, chunk) gives the in-chunk answer;
2. an aggregate per (series, chunk) (combined map-side, so hot series do not
   concentrate) gives the chunk's last row or last non-null value;
3. a window over those summaries (one row per chunk) passes it to the next
   chunk, and a join on (series, chunk) attaches it to the rows.

``split_by`` must never decrease along the order. Without it, a single window
per series is used, which is right when series are known to be short (for
example after monthly resampling, where a series has at most 12 rows a year).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    largest: bool,
    known_only: bool = False,
) -> DataFrame:
    """One row per ``keys`` group: ``value`` on the group's first (or last)
    row in ``order``; with ``known_only``, on its first (or last) row whose
    value is not null.

    ``order[0]`` must be a fixed-width column (a date) and the remaining
    columns break ties. The first aggregate groups by the tie-breakers too and
    orders by ``order[0]`` alone, so Spark runs it as a hash aggregate that
    combines map-side (a group holding many rows does not concentrate); only
    its small result is ordered by the full key."""
    lead, rest = order[0], list(order[1:])
    pick = F.max_by if largest else F.min_by
    top = F.max if largest else F.min
    present = F.col(value).isNotNull() if known_only else F.lit(True)
    at = F.when(present, F.col(lead))
    partial = df.groupBy(*keys, *rest).agg(pick(F.col(value), at).alias("_v"), top(at).alias("_at"))
    full = F.when(F.col("_at").isNotNull(), F.struct(F.col("_at"), *_cols(rest)))
    return partial.groupBy(*keys).agg(pick(F.col("_v"), full).alias(out))


def first_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Attach ``out``: the value on the first row of each ``keys`` group in ``order``.

    Computed as an aggregate (partial aggregation absorbs hot groups) joined
    back on the keys, so no group is sorted in one task."""
    firsts = _extreme(df, keys, order, value, out, largest=False)
    return df.join(firsts, list(keys), "inner")


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    split_by: Column | None = None,
) -> DataFrame:
    """Attach ``out``: ``value`` on the previous row of the group (null on the first)."""
    if split_by is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order))
        return df.withColumn(out, F.lag(value).over(w))

    chunked = df.withColumn(_CHUNK, split_by)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
    inner = chunked.withColumn("_lag", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    tails = _extreme(chunked, [*keys, _CHUNK], order, value, "_tail", largest=True)
    tails = tails.withColumn(
        "_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(_CHUNK))
    ).drop("_tail")
    return (
        inner.join(tails, [*keys, _CHUNK], "inner")
        .withColumn(out, F.when(F.col("_rn") == 1, F.col("_prev_tail")).otherwise(F.col("_lag")))
        .drop(_CHUNK, "_lag", "_rn", "_prev_tail")
    )


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    previous_out: str | None = None,
    split_by: Column | None = None,
) -> DataFrame:
    """Attach ``out``: the latest non-null ``value`` up to and including each row.

    With ``previous_out``, also attach the carried value of the previous row
    (null on the first row of the group)."""
    if split_by is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order))
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        df = df.withColumn(out, F.last(value, ignorenulls=True).over(running))
        if previous_out:
            df = df.withColumn(previous_out, F.lag(out).over(w))
        return df

    chunked = df.withColumn(_CHUNK, split_by)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = chunked.withColumn("_ff", F.last(value, ignorenulls=True).over(running))
    if previous_out:
        inner = inner.withColumn("_ff_prev", F.lag("_ff").over(w)).withColumn("_rn", F.row_number().over(w))
    tails = _extreme(chunked, [*keys, _CHUNK], order, value, "_tail", largest=True, known_only=True)
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.withColumn("_carry", F.last("_tail", ignorenulls=True).over(before)).drop("_tail")
    joined = inner.join(tails, [*keys, _CHUNK], "inner").withColumn(out, F.coalesce("_ff", "_carry"))
    drop = [_CHUNK, "_ff", "_carry"]
    if previous_out:
        joined = joined.withColumn(
            previous_out,
            F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.coalesce("_ff_prev", "_carry")),
        )
        drop += ["_ff_prev", "_rn"]
    return joined.drop(*drop)
