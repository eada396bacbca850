from __future__ import annotations

import math
import random

from almanac.llm.vector_search import top_matches, whole_vectors


def plain(rows, every, k):
    whole = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for q in whole:
        if q % every == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q]
            out.update((q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1))
    return out


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(3)
    common = [0.5, -0.25, 1.0]
    rows = [(i, rng.choice([common, [rng.choice([rng.gauss(0, 1), 0.0]) for _ in range(3)]])) for i in range(300)]
    rows += [(400, None), (500, [None, 0.0, 0.0]), (600, [math.nan, 0.0, 0.0]), (700, [math.inf, 0.0, 0.0]), (None, common), (800, [9e4, -9e4, 1.0])]
    rng.shuffle(rows)
    vectors = whole_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int"))
    for k in (7, 1000):
        found = top_matches(vectors, vectors.where("vec_id % 20 = 0"), k)
        assert {tuple(r) for r in found.collect()} == plain(rows, 20, k)
    assert top_matches(vectors.limit(0), vectors.limit(0), 5).count() == 0
    assert top_matches(vectors, vectors.limit(0), 5).count() == 0


def test_vectors_of_different_lengths(spark):
    rng = random.Random(5)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(i % 5)]) for i in range(90)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    padded = [(i, v + [0.0] * (4 - len(v))) for i, v in rows]
    # Multiples of 20 are all empty vectors; multiples of 7 have every length.
    for every in (20, 7):
        found = top_matches(vectors, vectors.where(f"vec_id % {every} = 0"), 6)
        assert {tuple(r) for r in found.collect()} == plain(padded, every, 6)
