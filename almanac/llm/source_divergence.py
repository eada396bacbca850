"""How the sources of each language differ in the terms that they use.

Each source of a language is compared with every other source, over all terms that are common
enough in the language, and with the language as a whole, term by term. A term's share in a
source is smoothed and scaled to whole numbers, so every figure is exact.

The terms that set a source apart most are found with a dominance skyband. A term's value rises
with its count in the source and falls with its count in the language. So of two terms, the one with
no lower count there, no higher count here and the earlier spelling always ranks first. A term that ``top``
others dominate in this way cannot be among the ``top`` first, whatever the totals are. Each partition
keeps the others, partitions are merged in two steps, and only what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.tables import read, written

MIN_DOCS = 10
TOP = 10
SCALE = 1_000_000_000
#: Distinct terms that a task counts, and rows of which it builds a skyband, before it hands them on.
COUNTED_TERMS = 400_000
BAND_ROWS = 400_000
#: Terms times sources that are compared at once.
TILE_CELLS = 1 << 17
MERGED_AT_ONCE = 32

# A term is a run of ASCII letters and of characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"
_BAND = "lang string, source string, term string, n long, lang_n long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group its terms with how often and in how many documents they occur, and a row without a term."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            terms = [None, *n]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([0, *n.values()], pa.int64()),
                    pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )
        found.clear()

    for batch in batches:
        columns = batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())
        for lang, source, text in zip(*(c.to_pylist() for c in columns), strict=True):
            n, docs = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_TERM_BYTES).split()
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in found.values()) > COUNTED_TERMS:
            yield from counted()
    yield from counted()


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, top: int) -> np.ndarray:
    """Indexes of the terms that fewer than ``top`` others dominate: with no lower ``n``, no higher
    ``lang_n`` and an earlier ``place``. Places are distinct."""
    order = np.lexsort((place, lang_n, -n))
    same = np.concatenate([[0], np.cumsum((np.diff(n[order]) != 0) | (np.diff(lang_n[order]) != 0))])
    order = order[np.arange(len(order)) - np.searchsorted(same, same) < top]  # of equal counts the first spellings
    kept = np.empty(len(order), dtype=np.int64)
    least, first, size = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=np.int64), 0
    for i, m, p in zip(order.tolist(), lang_n[order].tolist(), place[order].tolist(), strict=True):
        # What is dominated by that many terms is so by that many of the kept ones.
        if size < top or np.count_nonzero((least[:size] <= m) & (first[:size] < p)) < top:
            kept[size], least[size], first[size] = i, m, p
            size += 1
    return kept[:size]


def _band_of(table: pa.Table, top: int) -> pa.Table:
    """The rows of one group that its skyband keeps."""
    place = np.empty(table.num_rows, dtype=np.int64)
    place[pc.sort_indices(table.column("term").cast(pa.binary())).to_numpy()] = np.arange(table.num_rows)
    return table.take(pa.array(skyband(table.column("n").to_numpy(), table.column("lang_n").to_numpy(), place, top)))


def _partition_bands(top: int):
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pruned(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).sort_by([("lang", "ascending"), ("source", "ascending")])
            keys = [pc.rank(table.column(c), tiebreaker="min").to_numpy() for c in ("lang", "source")]
            edges = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), table.num_rows], strict=True):
                yield from _band_of(table.slice(a, b - a), top).to_batches()

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BAND_ROWS:
                yield from pruned(held)
                held, rows = [], 0
        if rows:
            yield from pruned(held)

    return bands


def _compare(table: pa.Table) -> pa.Table:
    """Sums of the differences between all sources over the terms of one tile."""
    marks = pc.is_null(table.column("term"))
    sources = table.filter(marks).sort_by("source")
    rest = table.filter(pc.invert(marks))
    names = sources.column("source")
    column = pc.index_in(rest.column("source"), value_set=names.combine_chunks()).to_numpy()
    terms = rest.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(sources.column("p").to_numpy()[None], len(terms.dictionary), axis=0)
    shares[terms.indices.to_numpy(zero_copy_only=False), column] = rest.column("p").to_numpy()
    lows, highs, sums = [], [], []
    for i in range(len(names) - 1):
        own, other = shares[:, i : i + 1], shares[:, i + 1 :]
        apart = own - other
        sums.append((apart * apart // (own + other)).sum(axis=0, dtype=np.int64))
        lows.append(np.full(len(names) - 1 - i, i))
        highs.append(np.arange(i + 1, len(names)))
    low, high, total = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (lows, highs, sums))
    both = [names.take(pa.array(np.concatenate(x))) for x in ((low, high), (high, low))]
    lang = pa.array([table.column("lang")[0].as_py()] * (2 * len(low)), pa.string())
    return pa.table([lang, *both, pa.array(np.concatenate([total, total]))], names=["lang", "source", "item", "value"])


def _share(n: str, total: str) -> Column:
    """The smoothed share of ``n`` in ``total`` as a whole number; null where a language has no terms."""
    return F.expr(f"cast(1 + (cast({n} + 2 as decimal(20, 0)) * {SCALE}) div nullif({total} + 2 * terms, 0) as bigint)")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame, *, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language.

    ``docs`` has text, lang and source; other columns are not read, and nulls count as ''. A term
    is a run of letters, with A-Z as a-z; those in at least ``min_docs`` documents of a language
    count. Its share p is ``1 + floor(10**9 * (n + 2) / (N + 2 * V))`` for n occurrences, with N of all
    counted terms and V such terms. Shares p and q differ by ``floor((p - q)**2 / (p + q))``.

    Part ``pair`` has each other source of the language with the sum of differences over all terms, 0
    where no term counts. Part ``term`` has the ``top`` terms that are more common in the source than in the
    language. Ranks go by value, then by the item's UTF-8 bytes. Repeated rows count each time. An
    empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    found = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    all_sources = Window.partitionBy("lang", "term")
    found = found.withColumn("docs", F.sum("docs").over(all_sources)).withColumn("lang_n", F.sum("n").over(all_sources))
    counts = written(found.where((F.col("docs") >= min_docs) | F.col("term").isNull()).drop("docs"), "terms")

    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if(F.col("term").isNull()).alias("sources")
    )
    vocabulary = counts.where("term is not null").select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    sources = written(
        sources.join(langs, "lang").join(vocabulary, "lang", "left").na.fill(0, ["terms"]).withColumn(
            "tiles", F.greatest(F.ceil(F.col("terms") * F.col("sources") / TILE_CELLS), F.lit(1))
        ),
        "sources",
    )

    kept = counts.where("term is not null")
    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")
    rows = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("p"), F.pmod(F.xxhash64("term"), "tiles").alias("tile")
    )
    marks = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total").alias("p"), every_tile)
    tiles = rows.unionByName(marks.na.fill(0, ["p"])).groupBy("lang", "tile")
    pairs = tiles.applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def merged(table: pa.Table) -> pa.Table:
        return _band_of(table.select(["lang", "source", "term", "n", "lang_n"]), top)

    bands = kept.select("lang", "source", "term", "n", "lang_n").mapInArrow(_partition_bands(top), _BAND)
    some = F.floor(F.spark_partition_id() / MERGED_AT_ONCE).alias("some")
    bands = bands.select("*", some).groupBy("lang", "source", "some").applyInArrow(merged, _BAND)
    bands = bands.groupBy("lang", "source").applyInArrow(merged, _BAND)
    shares = bands.join(sources, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")
    )
    terms = shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of documents differ from each other and from their language."""
    return divergence(read(spark, tables_dir, "documents"))
