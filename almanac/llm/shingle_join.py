"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets is at least the threshold.

1. One scan gives each document's set size, a fingerprint of the set, and 32 band keys of
   three min-hashes each, with a sketch. Equal sets link by fingerprint, and only one of each goes on.
2. Documents that share a band key and have similar sketches are dealt to common tiles. Two documents
   at similarity 0.8 share no key with a probability of about 1e-10, and have too different sketches with
   one of about 1e-7.
3. In a tile, documents are banded by set size, so that only sizes that allow the threshold
   meet. Hashed bitmaps bound the overlap of two sets from above by counting bits; only pairs
   that pass are intersected exactly, as sorted arrays. Pairs already connected are skipped,
   so a group of a thousand copies costs a thousand comparisons.
4. The links give connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.near_groups import TILE_BYTES, band_keys, similar_pairs, sketches
from almanac.llm.shingles import mix, shingle_sets
from almanac.llm.tables import read, written

BANDS, ROWS = 32, 3

_MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_FEATURES = "doc_id long, n_bytes long, n_shingles long, set_hash binary, keys array<long>, sketch long, sketch_2 long"


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    lows = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[None, at : at + 4096] * _MULTIPLIERS[:, None]
        np.minimum(lows, part.min(axis=1), out=lows)
    return lows


def _features(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, keys, marks = [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                sums = (shingles.sum(), mix(shingles ^ np.uint64(len(shingles))).sum())
                prints.append(np.array(sums, dtype=np.uint64).tobytes())
                lows = _min_hashes(shingles)[None]
                keys.append(band_keys(lows, BANDS)[0] if len(shingles) else None)
                marks.append(sketches(lows)[:, 0])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(counts, pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    *(pa.array([mark[k] for mark in marks], pa.int64()) for k in range(2)),
                ],
                names=["doc_id", "n_bytes", "n_shingles", "set_hash", "keys", "sketch", "sketch_2"],
            )

    return scan


def similar_document_groups(
    docs: DataFrame, *, size: int = 5, threshold: int = 80, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs``.

    ``docs`` has doc_id (integer) and text; other columns are not read.
    component_id is the smallest doc_id reachable by links of ``threshold`` percent
    similarity (80 or more), itself included. A text with fewer than ``size`` words is one
    shingle. Null, empty and blank texts have no shingle and link with nothing. Rows that
    repeat a doc_id share its component; a null doc_id links with nothing and has a
    null component. An empty table gives an empty result.
    """
    if threshold < 80:
        raise ValueError("candidate search is made for a threshold of 80 percent or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = written(
        docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).mapInArrow(
            _features(size), _FEATURES
        ),
        "shingles",
    )
    known = features.where("doc_id is not null and n_shingles > 0")
    equal = known.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("a"))
    same = known.join(equal, ["n_shingles", "set_hash"]).where("a < doc_id").select("a", F.col("doc_id").alias("b"))
    # One row for each set. Rows that repeat an id are one item with all their keys.
    firsts = known.join(equal.withColumnRenamed("a", "doc_id"), ["n_shingles", "set_hash", "doc_id"])
    items = firsts.select(F.col("doc_id").alias("id"), "keys", "sketch", "sketch_2", "n_bytes")
    sizes = items.groupBy("id").agg(F.sum("n_bytes").alias("n_bytes"))
    texts = docs.withColumnRenamed("doc_id", "id")
    # Candidates are a share of all documents, so texts are always dealt by id, at any size.
    links = similar_pairs(
        items, sizes, lambda ids: texts.join(ids.hint("merge"), "id"), lambda t: shingle_sets(t, size), threshold, tile_bytes
    )
    groups = connected_components(links.unionByName(same)).withColumnRenamed("node", "doc_id")
    return features.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity 0.8 or more."""
    return similar_document_groups(read(spark, tables_dir, "documents"))
