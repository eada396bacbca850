"""Correlation of every pair of series, in blocks.

Series are dealt to blocks, and each task takes two blocks and compares their series by matrix products.
A series is sent once per block, and a pair leaves its task as one finished row, so what is shuffled
does not grow with the number of pairs times the periods they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.session import new_work_folder

BLOCK = 1000
#: Pairs whose variance over common periods is a smaller share of their squares are computed one by one.
_EXACT_BELOW = 1e-4


def _one_by_one(a: np.ndarray, b: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``a`` with the same row of ``b``, where ``both`` hold; NaN without variation."""
    n = both.sum(axis=1)
    varies, centred = np.ones(len(a), dtype=bool), []
    for side in (a, b):
        varies &= np.where(both, side, np.inf).min(axis=1) < np.where(both, side, -np.inf).max(axis=1)
        mean = np.where(both, side, 0).sum(axis=1) / n
        centred.append(np.where(both, side - mean[:, None], 0))
    squares = np.sqrt((centred[0] ** 2).sum(axis=1)) * np.sqrt((centred[1] ** 2).sum(axis=1))
    found = (centred[0] * centred[1]).sum(axis=1) / np.where(squares > 0, squares, np.nan)
    return np.where(varies, found, np.nan)


def _correlate(table: pa.Table) -> pa.Table:
    """All pairs between the series of two blocks, or within one."""
    ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
    points = table.column("points").combine_chunks()
    series = np.repeat(np.arange(len(ids)), points.value_lengths().to_numpy())
    periods, at = np.unique(points.flatten().field(0).to_numpy(), return_inverse=True)
    held, value = np.zeros((len(ids), len(periods))), np.zeros((len(ids), len(periods)))
    held[series, at], value[series, at] = 1, points.flatten().field(1).to_numpy()
    # Values around zero lose least when squares are subtracted.
    centred = np.where(held > 0, value - (value.sum(axis=1) / held.sum(axis=1))[:, None], 0)

    first, second = table.column("x")[0].as_py(), table.column("y")[0].as_py()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    x, y, in_x, in_y = centred[left], centred[right].T, held[left], held[right].T
    count = in_x @ in_y
    wanted = count >= 2
    if first == second:
        wanted &= ids[left][:, None] < ids[right]
    i, j = np.nonzero(wanted)
    n = count[i, j]
    sum_x, sum_y, square_x, square_y = ((p @ q)[i, j] for p, q in ((x, in_y), (in_x, y), (x * x, in_y), (in_x, y * y)))
    var_x, var_y = square_x - sum_x * sum_x / n, square_y - sum_y * sum_y / n
    close = (var_x <= _EXACT_BELOW * square_x) | (var_y <= _EXACT_BELOW * square_y)
    scale = np.sqrt(np.where(close, 1, var_x)) * np.sqrt(np.where(close, 1, var_y))
    found = ((x @ y)[i, j] - sum_x * sum_y / n) / scale
    i, j = left[i], right[j]
    close = np.flatnonzero(close)
    for some in np.array_split(close, len(close) * len(periods) // 1_000_000 + 1):
        found[some] = _one_by_one(value[i[some]], value[j[some]], (held[i[some]] * held[j[some]]) > 0)
    a, b = np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])
    correlation = pa.array(np.clip(found, -1, 1), from_pandas=True)
    return pa.table({"a": a, "b": b, "periods": n.astype(np.int64), "correlation": correlation})


def pairwise_correlations(values: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pearson's coefficient of every two series over the periods that both have, if these are two or more:
    ``a, b, periods, correlation``, with ``a < b``. Null if either series does not vary over them.

    ``values`` has ``id`` and ``period`` (integers, unique together) and ``value`` (double)."""
    spark = values.sparkSession
    path = f"{new_work_folder(spark, 'series')}/points"
    points = F.collect_list(F.struct(F.col("period").cast("long"), "value")).alias("points")
    values.where("value is not null").groupBy(F.col("id").cast("long").alias("id")).agg(points).write.parquet(path)
    series = spark.read.parquet(path)
    blocks = -(-series.count() // block) or 1
    own, other = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    met = series.select("id", "points", own, other)
    met = met.select("id", "points", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    # A task's work follows its pairs, not its bytes, so tasks are not joined by size.
    tiles = met.repartition(blocks * (blocks + 1) // 2, "x", "y").groupBy("x", "y")
    return tiles.applyInArrow(_correlate, "a long, b long, periods long, correlation double")
