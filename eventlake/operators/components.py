"""Connected components over links, without joining the members of a group to each other.

Every node starts with its own id as its label. A round takes the smallest
label among a node's neighbours and then the label of that label, so a
label travels twice as far in each round and a chain of a thousand links
settles in about ten. Rounds go on until no label changes. Each one is
checkpointed to the folder all executors share, so a lost executor costs
part of one round and the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.versions import work_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(id, component) for every id in ``links``; component is the smallest id reachable.

    ``links`` holds pairs of non-NULL integer ids, in any direction, repeated
    or not; a pair of equal ids makes a component of one. The links are
    computed once.
    """
    work_root(links.sparkSession)
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b"))
    both = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .dropDuplicates().checkpoint())
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component")).checkpoint()
    while True:
        nearest = (both.join(labels, both.b == labels.id)
                   .groupBy(F.col("a").alias("near_id")).agg(F.min("component").alias("near")))
        lowered = (labels.join(nearest, F.col("id") == F.col("near_id"))
                   .select("id", "component", F.least("component", "near").alias("lower")))
        target = labels.select(F.col("id").alias("target"), F.col("component").alias("beyond"))
        updated = (lowered.join(target, F.col("lower") == F.col("target"))
                   .select("id", F.least("lower", "beyond").alias("label"),
                           (F.least("lower", "beyond") < F.col("component")).alias("changed"))
                   .checkpoint())
        labels = updated.select("id", F.col("label").alias("component"))
        if updated.where("changed").isEmpty():
            return labels


def component_labels(edges: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """``edges`` holds (item, key) pairs; returns (item, label = smallest item id in its component).

    Items that share a key belong together: each is linked to the smallest
    item of the key, never to all the others. Items must be non-NULL integers.
    """
    work_root(edges.sparkSession)
    e = edges.select(F.col(item).alias("item"), F.col(key).alias("key")).dropDuplicates().checkpoint()
    first = e.groupBy("key").agg(F.min("item").alias("first"))
    labels = connected_components(e.join(first, "key"), "item", "first")
    return labels.select(F.col("id").alias(item), F.col("component").alias("label"))
