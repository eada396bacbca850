"""Toxicity scores from a linear classifier on character n-grams.

A text's features are its runs of 4 to 6 bytes (A-Z as a-z, white space as a space), hashed
to a fixed table. A run is a feature of its own for occurring at all, and at least twice, 3 and
5 times: a word that is harmless once can mark a text that keeps repeating it. Each feature
is scaled by its naive Bayes log-count ratio: how much more often toxic training texts have it
than others. The scaled features of a text are brought to length one for each number of
occurrences, so that the many runs that occur once do not drown the repeated ones. A logistic
regression is fitted on them.

The fit reads a bounded sample of labelled rows and yields tables of fixed size, which go
to every task; scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.shingles import slices
from almanac.llm.tables import read

SAMPLE_ROWS = 8000
TOXIC_FROM = 0.3
TABLE_BITS = 18
SHORTEST, LONGEST = 4, 6
#: Numbers of occurrences that count; each has a table of its own.
OCCURRENCES = (1, 2, 3, 5)

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


class Model(NamedTuple):
    """``ratio`` and ``weight`` by feature, and the intercept."""

    ratio: np.ndarray
    weight: np.ndarray
    intercept: float


def features(text: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of a text given as bytes, ascending. The bits above ``TABLE_BITS``
    are the place in ``OCCURRENCES``."""
    data = np.full(len(text) + 2, 32, dtype=np.uint32)
    data[1:-1] = _FOLD[text]
    state, found = np.zeros(len(data), dtype=np.uint32), []
    for n in range(1, min(LONGEST, len(data)) + 1):
        state = state[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :]
        if n >= SHORTEST:
            mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            found.append((mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS))
    if not found:
        return np.zeros(0, dtype=np.uint32)
    runs, times = np.unique(np.concatenate(found), return_counts=True)
    return np.concatenate([runs[times >= least] + np.uint32(k << TABLE_BITS) for k, least in enumerate(OCCURRENCES)])


def texts_as_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in slices(texts):
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            yield data[a:b]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each part of ``values``; parts follow one another and may be empty."""
    sums, filled = np.zeros(len(sizes)), sizes > 0
    sums[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled], dtype=np.float64)
    return sums


def fit(texts: pa.Array, labels: np.ndarray, *, rounds: int = 16, batch: int = 128, decay: float = 1e-4) -> Model:
    """Ratios by counting, then weights by stochastic gradient steps with a rate per feature.
    Without rows of both kinds, every score is the smoothed share of toxic rows."""
    levels = len(OCCURRENCES)
    size = levels << TABLE_BITS
    kinds = np.array([(labels == 0).sum(), (labels == 1).sum()], dtype=np.float64)
    share = (kinds + 1) / (kinds.sum() + 2)
    counts = 2 * share[:, None] * np.ones(size)  # a feature never seen has a ratio of nothing
    for text, label in zip(texts_as_bytes(texts), labels.tolist(), strict=True):
        counts[label, features(text)] += 1
    ratio = np.log(counts[1] / share[1]) - np.log(counts[0] / share[0])
    weight, intercept = np.zeros(size), float(np.log(share[1] / share[0]))
    if not kinds.all():
        return Model(ratio.astype(np.float32), weight.astype(np.float32), intercept)

    # Features are numbered anew, frequent ones of each number of occurrences first, so that steps mostly touch
    # memory that is near. The sample is held as the low 16 bits of these numbers, with the size of each run of
    # numbers that have the same high bits.
    given = np.lexsort((-counts.sum(axis=0), np.arange(size) >> TABLE_BITS))
    number = np.empty(size, dtype=np.int32)
    number[given] = np.arange(size)
    ratio = ratio[given]
    bases = np.arange(0, size, 1 << 16)
    rows, runs, lengths = [], [], []
    for text in texts_as_bytes(texts):
        row = np.sort(number[features(text)])
        rows.append(row.astype(np.uint16))
        runs.append(np.diff(np.searchsorted(row, bases), append=len(row)))
        lengths.append(np.sqrt(_sums(ratio[row] ** 2, runs[-1].reshape(levels, -1).sum(axis=1)) + 1e-9))
    runs, lengths = np.array(runs), np.array(lengths)
    sizes = runs.reshape(len(rows), levels, -1).sum(axis=2)
    squares, square = np.full(size, 1e-8), 1e-8
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for some in np.array_split(order.permutation(len(rows)), max(1, len(rows) // batch)):
            at = np.concatenate([rows[i] for i in some], dtype=np.intp)
            at += np.repeat(np.tile(bases, len(some)), runs[some].ravel())
            parts = sizes[some].ravel()
            score = (_sums((ratio * weight)[at], parts).reshape(-1, levels) / lengths[some]).sum(axis=1) + intercept
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[some]) / len(some)
            step = np.bincount(at, np.repeat((error[:, None] / lengths[some]).ravel(), parts), size)
            step *= ratio
            step += decay * weight
            squares += step * step
            weight -= 0.5 * step / np.sqrt(squares)
            square += error.sum() ** 2
            intercept -= 0.5 * error.sum() / np.sqrt(square)
    return Model(ratio[number].astype(np.float32), weight[number].astype(np.float32), float(intercept))


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of each text, from 0 to 1."""
    scaled, squares = model.ratio * model.weight, model.ratio * model.ratio
    found = []
    for text in texts_as_bytes(texts):
        at = features(text)
        part = at >> np.uint32(TABLE_BITS)
        lengths = np.sqrt(np.bincount(part, squares[at], len(OCCURRENCES)) + 1e-9)
        found.append((np.bincount(part, scaled[at], len(OCCURRENCES)) / lengths).sum())
    return 1 / (1 + np.exp(-np.clip(np.array(found) + model.intercept, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on up to ``sample_rows`` labelled rows, taken in the order of a hash of doc_id.

    ``labels`` has doc_id and toxic (1 or 0; other values and nulls are left out). The sample
    is read by one task. Documents without a label, and labels without a document, are not used.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int64())]))
        table = table.sort_by("doc_id")
        model = fit(table.column("text"), table.column("toxic").to_numpy())
        arrays = [pa.array([part.tobytes()], pa.binary()) for part in model[:2]]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array([model.intercept])], names=["ratio", "weight", "intercept"])

    sample = sample.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("long"))
    row = sample.repartition(1).mapInArrow(fitted, "ratio binary, weight binary, intercept double").first()
    if row is None:  # an empty table has no task that could fit anything
        return fit(pa.array([], pa.string()), np.zeros(0, dtype=np.int64))
    return Model(np.frombuffer(row.ratio, np.float32), np.frombuffer(row.weight, np.float32), row.intercept)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score), one row for each row of ``docs`` (doc_id and text; other columns are not
    read). Null and empty texts get the score of a text without features."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(model, batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labelled ones that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = train(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
