"""Groups of similar texts: families of candidates, dealt to tiles of bounded size.

Each item brings band keys, hashes that similar items share with high probability, and a sketch
of 128 bits, two from each of 64 min-hashes, of which similar items have most in common. Items that share a key and have similar sketches
form a family, so chance matches do not chain unrelated items together. A family's texts are dealt to tiles of bounded size, and
only pairs in a tile are compared, exactly. Small families share a task's group, where each is compared by itself. A family too large for one tile first spreads
over several, each with the same few anchor items, which connects the bulk of it; only the
items left outside its main component then meet every tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.shingles import mix
from almanac.llm.tables import written

TILE_BYTES = 8 << 20
SIZE_BAND = 1.3
#: In buckets of up to so many items, all pairs of similar sketches are links; in larger ones, links join what they connect.
PAIRED = 16
#: Items of one key are compared by sketch if there are at most this many; else all go to one family.
SKETCHED = 4096
#: Min-hashes in which the sketches of similar items may differ. Of 64, two items at a similarity of 0.76
#: differ in about 12, in more than 26 with a probability of 6e-6, and unrelated ones that share a key in about 40.
#: Chance matches grow with the square of the number of items, so sketches must reject nearly all of them.
SKETCH_DISTANCE = 26

Sets = Callable[[pa.Array], Iterator[np.ndarray]]


def band_keys(lows: np.ndarray, bands: int) -> np.ndarray:
    """Band keys from min-hashes (one row per item, a multiple of ``bands`` columns)."""
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(lows), bands))
    for at in range(0, lows.shape[1], bands):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lows[:, at : at + bands])
    return keys.view(np.int64)


def sketches(lows: np.ndarray) -> np.ndarray:
    """Two rows, for the columns ``sketch`` and ``sketch_2``: each has a bit from each of an item's first 64 min-hashes."""
    mixed = mix(lows[:, :64] + np.uint64(7))
    bits = [((mixed >> np.uint64(k)) & np.uint64(1)).astype(np.uint8) for k in range(2)]
    return np.stack([np.packbits(b, axis=1).view(np.int64)[:, 0] for b in bits])


def _alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which sketches, given in rows of 64 bits, differ in few min-hashes."""
    return np.bitwise_count(np.bitwise_or.reduce(one ^ other).view(np.uint64)) <= SKETCH_DISTANCE


def _bitmaps(sets: list[np.ndarray], words: int) -> np.ndarray:
    """One row of ``words`` 64-bit words per set, with a bit for each element's hash."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = np.concatenate(sets) % np.uint64(words * 64)
    flags = np.zeros((len(sets), words * 64), dtype=np.uint8)
    flags[rows, bits.astype(np.int64)] = 1
    return np.packbits(flags, axis=1).view(np.uint64)


def similar_links(sets: list[np.ndarray], threshold: int, seeds: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, j) between sorted sets with Jaccard similarity of ``threshold``
    percent or more: enough of them to connect whatever such links connect.

    With ``seeds`` (a flag per set), only pairs with a seed in them count.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    group = np.arange(len(sets))
    band = np.zeros(len(sets), dtype=np.int64)
    band[order] = np.floor(np.log(sizes[order]) / np.log(max(SIZE_BAND, 100 / threshold)))
    links = []
    for b in np.unique(band[order]).tolist():
        # A partner is at most 100 / threshold times as large, so in this band or the next.
        tile = order[(band[order] == b) | (band[order] == b + 1)]
        step = max(1, (64 << 20) // max(64, int(sizes[tile].max()) * 2))
        words = int(sizes[tile].max()) * 2 // 64 + 1
        maps = np.concatenate([_bitmaps([sets[i] for i in tile[k : k + step]], words) for k in range(0, len(tile), step)])
        for at in range(int((band[tile] == b).sum())):
            i, later = tile[at], tile[at + 1 :]
            open_ = group[later] != group[i]
            open_ &= sizes[i] * 100 >= threshold * sizes[later]
            if seeds is not None:
                open_ &= seeds[later] | seeds[i]
            rest = np.flatnonzero(open_) + at + 1
            if not len(rest):
                continue
            both = sizes[i] + sizes[tile[rest]]
            only_i = np.bitwise_count(maps[at] & ~maps[rest]).sum(axis=1, dtype=np.int64)
            only_j = np.bitwise_count(maps[rest] & ~maps[at]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[i] - only_i, sizes[tile[rest]] - only_j)
            for j in tile[rest[(100 + threshold) * most >= threshold * both]].tolist():
                if group[i] == group[j]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= threshold * (sizes[i] + sizes[j] - shared):
                    links.append((int(i), j))
                    group[group == group[j]] = group[i]
    return links


def _tile_links(sets_of: Sets, threshold: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        ids, family = table.column("id").combine_chunks(), table.column("family").to_numpy()
        seeds = table.column("seed").to_numpy() if "seed" in table.column_names else None
        sets = list(sets_of(table.column("text")))
        edges = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1).tolist(), len(family)]
        links = []
        for begin, end in pairwise(edges):
            found = similar_links(sets[begin:end], threshold, None if seeds is None else seeds[begin:end])
            links += [(begin + i, begin + j) for i, j in found]
        a, b = (ids.take(pa.array([pair[k] for pair in links], pa.int64())) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return link


def _sketch_groups(sketch: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(an item, others) for each group of items that similar sketches connect."""
    rest = np.arange(sketch.shape[1])
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        reached = [first]
        while reached and len(rest):
            near = _alike(sketch[:, rest], sketch[:, [reached.pop()]])
            if near.any():
                yield first, rest[near]
                reached += rest[near].tolist()
                rest = rest[~near]


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between items of each key, from rows (key, id, sketch, sketch_2) sorted by key: between those with
    similar sketches, or in a bucket too large for that from its first item to all others."""
    held = None  # rows of the last key
    hub = None  # that key, if its bucket is already known to be large

    def links(rows: np.ndarray) -> pa.RecordBatch:
        key, item, sketch = rows[0], rows[1], rows[2:]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, dtype=np.int64)
        sizes = np.diff(np.append(starts, len(key)))
        size, first = np.repeat(sizes, sizes), np.repeat(item[starts], sizes)
        large = (size > SKETCHED) | (key == hub if hub is not None else False)
        found = [(first[large], item[large])]
        for start in starts[(sizes > PAIRED) & ~large[starts]].tolist():
            bucket = item[start : start + size[start]]
            for one, others in _sketch_groups(sketch[:, start : start + size[start]]):
                found.append((np.full(len(others), bucket[one]), bucket[others]))
        at = np.flatnonzero(~large & (size > 1) & (size <= PAIRED))
        for step in range(1, PAIRED):
            at = at[at + step < len(key)]
            at = at[key[at + step] == key[at]]
            near = at[_alike(sketch[:, at], sketch[:, at + step])]
            found.append((item[near], item[near + step]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        other = a != b
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[other]), pa.array(np.maximum(a, b)[other])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([column.to_numpy() for column in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        yield links(rows[:, :last])
        held, hub = rows[:, last:], hub if last == 0 else None
        if held.shape[1] > SKETCHED:
            hub = held[0, 0]
            yield links(held)
            held = held[:, :1]
    if held is not None:
        yield links(held)


def _families(items: DataFrame) -> DataFrame:
    """(id, family) of the items that share a band key with another that looks similar."""
    keyed = items.select(F.explode("keys").alias("key"), "id", "sketch", "sketch_2").repartition("key").sortWithinPartitions("key")
    links = keyed.mapInArrow(_bucket_links, "a long, b long")
    return connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("family"))


def similar_pairs(
    items: DataFrame,
    sizes: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    sets_of: Sets,
    threshold: int,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Links (a, b) that connect what pairs of ``threshold`` percent similarity connect.

    ``items`` has id (long), keys, sketch and sketch_2; an id may have several rows. ``sizes`` has id, unique, and
    n_bytes of the items to compare. ``fetch`` adds the column text to a table with the column id;
    ``sets_of`` turns texts into sorted sets.
    """
    link = _tile_links(sets_of, threshold)
    members = written(_families(items).join(sizes, "id"), "families")
    mark = F.xxhash64("id")
    families = members.groupBy("family").agg(
        F.greatest(F.ceil(F.sum("n_bytes") / tile_bytes), F.lit(1)).alias("tiles"),
        F.array(F.min("id"), F.max("id"), F.min_by("id", mark), F.max_by("id", mark)).alias("anchors"),
    )
    home = F.pmod(mark, F.col("tiles"))
    # Families of one tile are packed by hash, to about a quarter of a tile's bytes; others have their tiles to themselves.
    packs = 4 * (members.agg(F.sum("n_bytes")).first()[0] or 0) // tile_bytes + 1
    pack = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("family"), F.lit(packs))).otherwise(F.col("family"))
    every = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    dealt = members.join(families, "family").select(
        "id",
        "family",
        "tiles",
        "n_bytes",
        pack.alias("pack"),
        home.alias("home"),
        F.explode(F.when(F.array_contains("anchors", F.col("id")), every).otherwise(F.array(home))).alias("tile"),
    )
    texts = fetch(dealt.select("id", "family", "tiles", "pack", "tile"))
    links = written(texts.groupBy("tiles", "pack", "tile").applyInArrow(link, "a long, b long"), "links")

    wide = dealt.where("tiles > 1 and tile = home").drop("tile")
    if wide.isEmpty():
        return links
    parts = connected_components(links).withColumnRenamed("node", "id")
    wide = wide.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    sizes = wide.groupBy("family", "part").count()
    main = sizes.groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    wide = wide.join(main, "family").withColumn("seed", F.expr("part != main"))
    outside = wide.where("seed").groupBy("family").agg(F.ceil(F.sum("n_bytes") / tile_bytes).alias("rows"))
    wide = wide.join(outside, "family")
    # Tiles are now (home, row): all items of a home meet the outside items of a row.
    rows = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("rows", F.lit(1)) - 1))
    meeting = wide.select("id", "family", "home", rows.alias("row"), F.lit(False).alias("seed"))
    row = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest("rows", F.lit(1)))
    seeds = wide.where("seed").select("id", "family", F.explode(every).alias("home"), row.alias("row"), "seed")
    meeting = meeting.unionByName(seeds).groupBy("id", "family", "home", "row").agg(F.max("seed").alias("seed"))
    across = fetch(meeting).groupBy("family", "home", "row").applyInArrow(link, "a long, b long")
    return links.unionByName(across)
