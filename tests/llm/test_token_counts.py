from __future__ import annotations

import os

from almanac.llm.token_counts import length_report, token_lengths


def test_report_matches_brute_force(spark):
    lengths = [0, 0, 3, 3, 3, 10, 4095, 4096, 5000, 90_000, 90_000]
    table = spark.createDataFrame([(n, "x") for n in [*lengths, None]], "n_tokens long, block string")
    found = {r.n_tokens: r for r in length_report(table).collect()}
    assert set(found) == set(lengths)
    for limit, r in found.items():
        within = [n for n in lengths if n <= limit]
        cut = sum(min(n, limit) for n in lengths)
        assert (r.n_docs, r.docs_within, r.docs_over) == (lengths.count(limit), len(within), len(lengths) - len(within))
        assert (r.tokens_within, r.tokens_truncated, r.tokens_cut) == (sum(within), cut, sum(lengths) - cut)
        assert r.quantile == len(within) / len(lengths)
    assert length_report(table.limit(0)).count() == 0


def test_lengths_of_odd_texts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, None), (2, ""), (3, "the the"), (None, " the"), (3, "the the"), (4, "the" + " the" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in token_lengths(docs, vocabulary).collect()), key=repr)
    assert found == sorted([(1, 0), (2, 0), (3, 2), (3, 2), (None, 1), (4, 50_001)], key=repr)
