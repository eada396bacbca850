from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from almanac.llm.sharding import assign_shards


def shards(spark, rows, limit):
    table = spark.createDataFrame(rows, "doc_id long, n_bytes long, depth int, cell int")
    return assign_shards(table, F.col("doc_id"), F.col("n_bytes"), limit).collect()


def test_only_oversized_buckets_split(spark):
    rows = [(i, 10 + i % 50, 0, 0) for i in range(3000)] + [(9999, 5000, 0, 0)]
    found = shards(spark, rows, 6000)
    assert Counter((r.doc_id, r.n_bytes) for r in found) == Counter((r[0], r[1]) for r in rows)
    sizes = Counter()
    for r in found:
        assert len(r.shard_bits) == r.shard_depth
        for depth in range(r.shard_depth + 1):
            sizes[r.shard_bits[:depth]] += r.n_bytes
    leaves = {r.shard_bits for r in found}
    assert len(leaves) > 10 and all(sizes[leaf] <= 6000 for leaf in leaves)
    # The bucket that each shard was split from did not fit, and no shard lies in another.
    assert all(sizes[leaf[:-1]] > 6000 for leaf in leaves)
    assert not any(leaf[:d] in leaves for leaf in leaves for d in range(len(leaf)))


def test_one_shard_repeated_rows_and_odd_rows(spark):
    assert {(r.shard_bits, r.shard_depth) for r in shards(spark, [(1, 5, 0, 0), (2, None, 0, 0), (None, 5, 0, 0)], 10)} == {("", 0)}
    copies = shards(spark, [(1, 60, 0, 0)] * 3 + [(2, 60, 0, 0)], 100)
    assert len(copies) == 4 and len({r.shard_bits for r in copies if r.doc_id == 1}) == 1
    assert {r.shard_bits for r in copies if r.doc_id == 1}.isdisjoint(r.shard_bits for r in copies if r.doc_id == 2)
    assert shards(spark, [], 10) == []
