"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item that share a run of five words, the seed, are compared
as sequences of words (A-Z as a-z; ASCII punctuation only separates words). The longest
run they share is marked on both sides, then the longest among unmarked words, and so on
down to five words. Matching runs are found by Karp-Rabin hashes of five words, of which a
longer match is a diagonal. The marked share of the item counts, wherever its pieces stand,
so a reordered passage is caught too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from almanac.llm.shingles import slices, window_hashes, word_hashes
from almanac.llm.tables import read

SHORTEST_MATCH = 5
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

_SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<item_start:int,doc_start:int,length:int>>"
_GAPS = np.array([chr(b).isascii() and not chr(b).isalnum() for b in range(256)])


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed words of each text."""
    for _, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, _GAPS)
        yield from np.split(words, bounds[1:-1])


def _same_windows(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of places in ``a`` and ``b`` where the same ``size`` words begin."""
    a, b = window_hashes(a, size), window_hashes(b, size)
    order = np.argsort(a, kind="stable")
    low, high = np.searchsorted(a[order], b, "left"), np.searchsorted(a[order], b, "right")
    count = high - low
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return order[np.repeat(low, count) + nth], np.repeat(np.arange(len(b)), count)


def tile(item: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in doc, length), longest first; ties go to the
    smaller start in the document, then in the item."""
    i, j = _same_windows(item, doc, shortest)
    order = np.lexsort((i, i - j))
    i, j = i[order], j[order]
    tiles = []
    while len(i):
        # Places in a row on one diagonal are one match.
        first = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 1) | (np.diff(j) != 1)]))
        length = np.diff(np.append(first, len(i))) + shortest - 1
        best = np.lexsort((i[first], j[first], -length))[0]
        a, b, n = int(i[first[best]]), int(j[first[best]]), int(length[best])
        tiles.append((a, b, n))
        free = ((i + shortest <= a) | (i >= a + n)) & ((j + shortest <= b) | (j >= b + n))
        i, j = i[free], j[free]
    return tiles


class _Block:
    """Benchmark items with the seeds that lead to them."""

    def __init__(self, ids: list[int], items: list[np.ndarray]):
        self.ids, self.items = ids, items
        self.seeds = {}
        sizes = np.minimum([len(i) for i in items], SHORTEST_MATCH)
        for size in set(sizes[sizes > 0].tolist()):  # an item of fewer words has to match as a whole
            of = np.flatnonzero(sizes == size)
            runs = [window_hashes(items[k], size) for k in of]
            hashes, owners = np.concatenate(runs), np.repeat(of, [len(r) for r in runs])
            order = np.argsort(hashes, kind="stable")
            marks = np.zeros(1 << 22, dtype=bool)
            marks[hashes & np.uint64(len(marks) - 1)] = True
            self.seeds[size] = (hashes[order], owners[order], marks)

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs that share a seed."""
        found = set()
        for size, (hashes, owners, marks) in self.seeds.items():
            runs = window_hashes(words, size)
            at = np.flatnonzero(marks[runs & np.uint64(len(marks) - 1)])
            doc = np.searchsorted(bounds, at, side="right") - 1
            inside = at + size <= bounds[doc + 1]
            at, doc = at[inside], doc[inside]
            low, high = np.searchsorted(hashes, runs[at], "left"), np.searchsorted(hashes, runs[at], "right")
            for d, a, b in zip(doc.tolist(), low.tolist(), high.tolist(), strict=True):
                found.update((d, k) for k in owners[a:b].tolist())
        return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Block]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= block_bytes:
            yield _Block(ids, list(words_of(pa.array(texts))))
            ids, texts, size = [], [], 0
    yield _Block(ids, list(words_of(pa.array(texts, pa.string()))))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every document and benchmark item where the
    document holds at least the share ``coverage`` of the item's words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are not read.
    Tiles count in words. An item of fewer than five words has to occur as a whole. Null, empty and
    wordless texts match nothing. Rows that repeat give repeated matches; null ids stay null.

    The benchmark goes to every task in blocks of at most ``block_bytes`` and one text, each of
    which is held against all documents.
    """
    spark = docs.sparkSession

    def against(block: _Block) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                rows = []
                for first, data, offsets in slices(batch.column(1)):
                    words, bounds = word_hashes(data, offsets, _GAPS)
                    for d, k in sorted(block.candidates(words, bounds)):
                        item = block.items[k]
                        tiles = tile(item, words[bounds[d] : bounds[d + 1]], min(SHORTEST_MATCH, len(item)))
                        share = sum(n for _, _, n in tiles) / len(item)
                        if share >= coverage:
                            named = [{"item_start": a, "doc_start": b, "length": n} for a, b, n in tiles]
                            rows.append((first + d, block.ids[k], share, named))
                at, ids, shares, tiles = zip(*rows, strict=True) if rows else ([], [], [], [])
                kind = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at, pa.int64())),
                        pa.array(ids, pa.int64()),
                        pa.array(shares, pa.float64()),
                        pa.array(tiles, kind),
                    ],
                    names=["doc_id", "item_id", "coverage", "tiles"],
                )

        return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(match, _SCHEMA)

    found = None
    for block in _blocks(benchmark, block_bytes):
        found = against(block) if found is None else found.unionByName(against(block))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and where its pieces lie."""
    return benchmark_matches(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
