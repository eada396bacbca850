"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.shingles import mix
from almanac.llm.tables import written

#: Links that a task joins at once.
TASK_LINKS = 500_000


def forest(a: np.ndarray, b: np.ndarray, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, root of each) of the links between ``a`` and ``b``. The root is the smallest node of its
    component; with a ``turn`` above 0 the first one in an order that each turn shuffles anew."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    if turn:
        order = np.argsort(mix(nodes.view(np.uint64) + np.uint64(turn)))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        nodes, ends = nodes[order], place[ends]
    root = np.arange(len(nodes))
    one, other = ends[: len(a)], ends[len(a) :]
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (above := root[root]).tobytes() != root.tobytes():
            root = above
        one, other = root[one], root[other]
        apart = one != other
        one, other = one[apart], other[apart]
    return nodes, nodes[root]


def _forests(links: DataFrame, task_links: int, turn: int = 0) -> DataFrame:
    """(node, root) of the links (a, b) that each task reads, at most about ``task_links`` at once."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def roots() -> pa.RecordBatch:
            found = forest(*np.concatenate(held, axis=1), turn)
            return pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["node", "root"])

        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            size += batch.num_rows
            if size >= task_links:
                yield roots()
                held, size = [], 0
        if size:
            yield roots()

    return links.mapInArrow(joined, "node long, root long")


def connected_components(links: DataFrame, *, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, integers);
    component is the smallest node that links reach. Nulls link nothing; repeated
    links and links of a node to itself are harmless.

    Links that repeat are joined once. Each task joins its own links to stars. A node then has one root in each task that met it,
    however many links it had. A node that is nowhere a root is done once it points to one of its roots,
    and only links between roots go on to the next round. Rounds have as many tasks as their links
    need, and the last one has links for a single task. Then the nodes of each round, last
    to first, take the component of what they point to.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    # The links may come from a Python step. They are written first, so that no task needs two Python processes.
    links = written(links.where("a is not null and b is not null").distinct(), "links")
    rounds = []
    while (tasks := links.count() // task_links + 1) > 1:
        stars = _forests(links.coalesce(tasks), task_links, len(rounds) + 1)
        nodes = written(stars.groupBy("node").agg(F.collect_set("root").alias("roots")), "roots")
        first = F.array_min("roots")
        rounds.append(nodes.select("node", F.when(F.array_contains("roots", F.col("node")), F.col("node")).otherwise(first).alias("to")))
        between = nodes.where("size(roots) > 1").select(first.alias("a"), F.explode("roots").alias("b")).where("a != b")
        links = written(between.distinct(), "links")
    found = written(_forests(links.coalesce(1), task_links), "components")
    for nodes in reversed(rounds):
        found = nodes.join(found.toDF("to", "root"), "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    if rounds:
        found = written(found, "components")
        least = found.groupBy("root").agg(F.min("node").alias("component"))
        found = found.join(least, "root").select("node", F.col("component").alias("root"))
    return found.withColumnRenamed("root", "component")
