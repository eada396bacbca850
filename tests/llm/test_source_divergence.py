"""Source divergence against a brute-force statement of its figures."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from almanac.llm import source_divergence
from almanac.llm.source_divergence import divergence, skyband

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    groups: dict[tuple, Counter] = {}
    in_docs: Counter = Counter()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = TERM.findall(text)
        groups.setdefault((lang, source), Counter()).update(terms)
        in_docs.update((lang, t) for t in set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for (of, t), n in in_docs.items() if of == lang and n >= min_docs]
        counts = {s: Counter({t: c[t] for t in kept}) for (of, s), c in groups.items() if of == lang}
        whole = sum(counts.values(), Counter())

        def share(c: Counter, t: str, kept: list = kept) -> int:
            return 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        own = counts[source]
        pairs = [(sum(apart(share(own, t), share(c, t)) for t in kept), s) for s, c in counts.items() if s != source]
        terms = [(apart(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(found[:limit])}
    return out


@pytest.fixture
def texts() -> list[tuple]:
    draw = random.Random(5)
    words = ["Ab", "ab", "cd", "éa", "Éa", "x1y", "zz", "語", "q", "rs-tu", "v", "𝔘", "ﬁn"]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", None]), " ".join(draw.choices(words, range(1, 14), k=draw.randrange(30))))
        for _ in range(150)
    ]
    return [*rows, *rows[:5], ("fr", "alone", "once"), ("fr", "empty", None), ("it", "", "")]


def test_equals_brute_force(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(*r, 1) for r in texts], "lang string, source string, text string, n long").repartition(5)
    for cells, rows in ((1 << 17, 400_000), (8, 3)):  # whole, and in many small tiles and bands
        monkeypatch.setattr(source_divergence, "TILE_CELLS", cells)
        monkeypatch.setattr(source_divergence, "BAND_ROWS", rows)
        found = [tuple(r) for r in divergence(docs, min_docs=4, top=3).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute(texts, 4, 3)


def test_skyband_keeps_what_fewer_than_top_others_dominate():
    draw = np.random.default_rng(2)
    for top in (1, 3):
        n, m, place = draw.integers(0, 6, 80), draw.integers(0, 6, 80), draw.permutation(80)
        beaten = [((n >= n[i]) & (m <= m[i]) & (place < place[i])).sum() for i in range(80)]
        assert sorted(skyband(n, m, place, top)) == [i for i in range(80) if beaten[i] < top]


def test_empty_table_and_long_text(spark):
    schema = "lang string, source string, text string"
    assert divergence(spark.createDataFrame([], schema)).count() == 0
    rows = [("en", s, "word " * 100_000 + s) for s in ("a", "b")]
    found = divergence(spark.createDataFrame(rows, schema), min_docs=2).collect()
    assert {(r.source, r.part, r.item, r.value) for r in found} == {("a", "pair", "b", 0), ("b", "pair", "a", 0)}
