from __future__ import annotations

import random

from almanac.llm import components
from almanac.llm.components import connected_components
from almanac.llm.tables import written


def plain_components(links):
    group = {x: x for link in links for x in link if None not in link}
    for a, b in links:
        if None not in (a, b) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {x: low if g == high else g for x, g in group.items()}
    return group


def test_components_match_union_find_in_any_number_of_rounds(spark):
    rng = random.Random(3)
    chain = list(range(-20, 100))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False)]
    links += [(1000, 1000 + k) for k in range(120)] + [(1200, 1199 - k) for k in range(20)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)]
    links += [(None, 3000), (3001, None), (3002, 3002), (5, 4)]
    rng.shuffle(links)
    table = spark.createDataFrame(links, "a long, b int").repartition(5)
    expected = plain_components(links)
    for task_links in (30, 200, 500_000):
        found = connected_components(table, task_links=task_links).collect()
        assert len(found) == len(expected)
        assert {r.node: r.component for r in found} == expected
    assert connected_components(table.limit(0)).count() == 0


def test_a_long_chain_takes_few_jobs(spark):
    table = spark.range(2000).selectExpr("id as a", "id + 1 as b")
    spark.sparkContext.setJobGroup("components-of-a-chain", "")
    try:
        assert {r.component for r in connected_components(table).collect()} == {0}
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components-of-a-chain")) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_rows_follow_the_nodes_however_often_links_repeat(spark, monkeypatch):
    rows, forests = [], components._forests

    def counted(*args):
        found = written(forests(*args), "counted")
        rows.append(found.count())
        return found

    monkeypatch.setattr(components, "_forests", counted)
    table = spark.range(16 * 400).selectExpr("id % 400 div 2 * 3 + id % 2 as a", "a + 1 as b").repartition(5)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "100")
    try:
        found = {r.node: r.component for r in connected_components(table, task_links=100).collect()}
    finally:
        spark.conf.set(batch, before)
    assert found == {node: node - node % 3 for node in range(600)}
    assert len(rows) > 1
    assert sum(rows) <= 2 * len(found)


def test_chains_and_dense_graphs_are_joined_from_small_parts(spark):
    rng = random.Random(5)
    ids = rng.sample(range(10**6), 1500)
    links = [*zip(ids[:1000], ids[1:1000], strict=False)]
    links += [(rng.choice(ids[1000:]), rng.choice(ids[1000:])) for _ in range(2000)]
    table = spark.createDataFrame(links, "a long, b long")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "100")
    try:
        found = {r.node: r.component for r in connected_components(table, task_links=100).collect()}
    finally:
        spark.conf.set(batch, before)
    assert found == plain_components(links)
