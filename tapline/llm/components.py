"""Connected components of a link table, by merging forests in ever fewer tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store

MERGE_FACTOR = 8


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of this task's links with the smallest node it reaches here."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for begin in range(0, len(nodes), 100_000):
        part = nodes[begin:begin + 100_000]
        yield pa.record_batch({"node": pa.array(part, pa.int64()), "root": pa.array([root(x) for x in part], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (bigint columns a and b) with the smallest node reachable from each.

    Every task merges its own links.  Nodes whose groups differ between tasks
    give links between those groups' smallest nodes, and only these go on to the
    next level, which has an eighth of the tasks.
    """
    labels = []
    while True:
        stars = store(links.mapInArrow(_forest, "node bigint, root bigint"))
        labels.append(store(stars.groupBy("node").agg(F.min("root").alias("component"))))
        links = store(stars.join(labels[-1], "node").where("root != component")
                      .select(F.col("root").alias("a"), F.col("component").alias("b")).distinct())
        if links.isEmpty():
            break
        links = links.coalesce(max(1, stars.rdd.getNumPartitions() // MERGE_FACTOR))
    out = labels[0]
    for label in labels[1:]:
        above = label.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        out = out.join(above, "component", "left").select("node", F.coalesce("higher", "component").alias("component"))
    return out
