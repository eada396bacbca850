from __future__ import annotations

import random

import numpy as np

from almanac.llm.decontamination import benchmark_matches, tile


def plain_tiles(item, doc, shortest):
    free_item, free_doc, tiles = [True] * len(item), [True] * len(doc), []
    while True:
        best = None
        for j in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                    n += 1
                if n >= shortest and (best is None or n > best[2]):
                    best = (i, j, n)
        if best is None:
            return tiles
        tiles.append(best)
        i, j, n = best
        free_item[i : i + n] = free_doc[j : j + n] = [False] * n


def test_tiles_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        item = rng.choices(range(rng.choice([2, 6, 40])), k=rng.randrange(1, 25))
        doc = rng.choices(range(6), k=10) + item[8:] + item[:9] + rng.choices(range(3), k=5)
        found = tile(np.array(item, np.uint64), np.array(doc, np.uint64), 3)
        assert found == plain_tiles(item, doc, 3)


def test_whole_reordered_and_partial_passages(spark):
    words = [f"w{i}" for i in range(40)]
    item, other = " ".join(words), "Short one!"
    benchmark = spark.createDataFrame([(1, item, 0), (2, other, 0), (3, None, 0), (4, "", 0)], "item_id long, text string, doc_id int")
    filler = " ".join(f"f{i}" for i in range(5000))
    rows = [
        (10, f"{filler} {item.upper()}, {filler}"),
        (11, " ".join(words[20:]) + ". And " + " ".join(words[:20])),
        (12, " ".join(words[:12])),
        (13, "a short, ONE here"),
        (14, None),
        (15, ""),
        (None, item),
        (10, item),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (1 << 20, 1):
        found = benchmark_matches(docs, benchmark, block_bytes=block_bytes).collect()
        assert sorted(((r.doc_id, r.item_id, r.coverage) for r in found), key=repr) == sorted(
            [(10, 1, 1.0), (10, 1, 1.0), (11, 1, 1.0), (13, 2, 1.0), (None, 1, 1.0)], key=repr
        )
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
