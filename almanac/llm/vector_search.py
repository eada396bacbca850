"""Exact top-k search by inner product, through distributed score histograms.

Every query is scored against every vector, in blocks of queries of a fixed size. A first
pass counts each query's scores in equal bins over its possible range. The bin that holds
the k-th highest score is divided again, until it is one score wide: the exact k-th value.
A last pass keeps what scores higher, and of what scores equal the smallest ids.

Vectors are scanned where they lie; only histograms and the final rows are shuffled, whose
number depends on the queries and tasks, not on how the scores are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.tables import read, written

SCALE = 64
BINS = 256
QUERY_BLOCK = 4096
ROW_BLOCK = 2048


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with each component x as floor(scale * x). Vectors that are null or hold a null
    or non-finite component are left out, and so are rows with a null vec_id."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    known = vectors.where("vec_id is not null and embedding is not null").where(fine)
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` components per vector: shorter vectors end in zeros, longer ones are cut."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((len(column), width))
    found[np.arange(width) < lengths[:, None]] = values[place < width]
    return found


class _Queries:
    """A block of queries: ids, vectors, and for each the range [low, high) that holds its k-th
    score, cut into bins of a width, with the number of scores above that range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        reach = np.floor(np.linalg.norm(vectors, axis=1) * longest) + 1
        self.low = -reach.astype(np.int64)
        self.width = np.maximum(1, -(-(2 * reach.astype(np.int64) + 1) // BINS))
        self.high = self.low + BINS * self.width
        self.above = np.zeros(len(ids), dtype=np.int64)
        self.exact = False

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores by query and id) for some rows at a time; a query's own row scores nothing."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at in range(0, len(ids), ROW_BLOCK):
                some = ids[at : at + ROW_BLOCK]
                found = (self.vectors @ _matrix(batch.column(1).slice(at, ROW_BLOCK), self.vectors.shape[1]).T).astype(np.int64)
                found[self.ids[:, None] == some[None, :]] = np.iinfo(np.int64).min
                yield some, found

    def narrow(self, counts: np.ndarray) -> None:
        """Move each range into the bin with the k-th score; the lowest bin where there are fewer."""
        down = self.above[:, None] + np.cumsum(counts[:, ::-1], axis=1)
        step = np.where(down[:, -1] >= self.k, np.argmax(down >= self.k, axis=1), BINS - 1)
        rows = np.arange(len(step))
        self.above = down[rows, step] - counts[rows, BINS - 1 - step]
        self.low += (BINS - 1 - step) * self.width
        self.high = np.minimum(self.high, self.low + self.width)
        self.exact = bool((self.width == 1).all())
        self.width = np.maximum(1, -(-self.width // BINS))


def _histogram(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        counts = np.zeros((len(q.ids), BINS), dtype=np.int64)
        for _, scores in q.scores(batches):
            bins = (scores - q.low[:, None]) // q.width[:, None]
            row, column = np.nonzero((scores >= q.low[:, None]) & (scores < q.high[:, None]))
            np.add(counts, np.bincount(row * BINS + bins[row, column], minlength=counts.size).reshape(counts.shape), out=counts)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["bin", "n"])

    return count


def _smallest(row: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` smallest ids of each row."""
    order = np.lexsort((ids, row))
    row, ids = row[order], ids[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], ids[kept]


def _winners(shared):
    """Rows above each query's k-th score and, of those that equal it, the smallest ids of this task."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        level = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for ids, scores in q.scores(batches):
            row, column = np.nonzero(scores > q.low[:, None])
            yield _rows(q.ids[row], ids[column], scores[row, column])
            row, column = np.nonzero(scores == q.low[:, None])
            level = _smallest(np.append(level[0], row), np.append(level[1], ids[column]), q.k)
        yield _rows(q.ids[level[0]], level[1], q.low[level[0]])

    return keep


def _rows(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec), pa.array(score)], names=["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, or all where there
    are fewer; ties go to the smaller vec_id.

    Both tables have vec_id and v, whole numbers, as ``whole_vectors`` gives them. Of two vectors of
    different lengths, the shorter counts as if it ended in zeros; an empty one scores 0. A query
    never matches a row with its own id. Scores are exact below 2**53. Rows that repeat a
    vec_id each count as candidates; a query that repeats is asked once. Without queries or other
    rows there is no match.
    """
    spark = vectors.sparkSession
    # The longest vector bounds every score.
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    longest = vectors.agg(F.max(norm)).first()[0] or 0.0
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    rows = queries.select("vec_id", "v").dropDuplicates(["vec_id"]).toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        ids = np.array([r.vec_id for r in block], dtype=np.int64)
        asked = _matrix(pa.array([r.v for r in block], pa.list_(pa.float64())), max(len(r.v) for r in block))
        q = _Queries(ids, asked, longest, k)
        while not q.exact:
            counted = vectors.mapInArrow(_histogram(spark.sparkContext.broadcast(q)), "bin long, n long")
            counts = np.zeros(len(ids) * BINS, dtype=np.int64)
            sums = counted.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
            counts[sums["bin"].to_numpy()] = sums["n"].to_numpy()
            q.narrow(counts.reshape(-1, BINS))
        found = found.unionByName(vectors.mapInArrow(_winners(spark.sparkContext.broadcast(q)), found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = written(whole_vectors(read(spark, tables_dir, "embeddings")), "vectors")
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"), 20)
