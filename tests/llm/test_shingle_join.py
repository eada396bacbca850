from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from almanac.llm.near_groups import similar_links
from almanac.llm.shingle_join import similar_document_groups
from almanac.llm.shingles import shingle_sets


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def plain_set(text, size=5):
    found = words(text)
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def plain_groups(rows):
    sets = [(i, plain_set(t)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def made_up_rows(seed=3):
    """Texts made up for the test: families of copies that drift apart, chains, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = rng.choices(vocabulary, k=60)
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three four", "É é", "é é", "a b", "x " * 3000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 9])):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
        texts.append(" ".join(shared + rng.choices(vocabulary, k=40)))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_shingle_sets_count_like_plain_python():
    texts = [t for _, t in made_up_rows()] + ["Tab\tand\x0bline\x1cfeed A B c"]
    found = list(shingle_sets(pa.array(texts), 5))
    assert [len(s) for s in found] == [len(plain_set(t)) for t in texts]
    distinct = {tuple(s.tolist()) for s in found}
    assert len(distinct) == len({frozenset(plain_set(t)) for t in texts})


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    for tile_bytes in (8 << 20, 1500):
        result = similar_document_groups(docs, tile_bytes=tile_bytes).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == plain_groups(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(similar_document_groups(docs).collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 0, 1), (3, 2, 3), (7, 2, 3), (7, 2, 3), (None, 2, None)]
    assert similar_document_groups(docs.limit(0)).count() == 0


def test_bitmap_bound_never_loses_a_link():
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 5, 40, 300):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(12):
            kept = base[rng.random(size) > rng.choice([0, 0.05, 0.15])]
            sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, size // 20, dtype=np.uint64)])))
    parent = list(range(len(sets)))
    links = similar_links(sets, 80)
    for i, j in links:
        parent = [parent[i] if p == parent[j] else p for p in parent]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if len(a) and len(b) and 100 * shared >= 80 * (len(a) + len(b) - shared):
                assert parent[i] == parent[j]
