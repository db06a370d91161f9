"""Connected components over a membership table.

Input rows say "node belongs to hub" (an author is listed on an edition, an
edition carries an ISBN or a work).  Two nodes are linked when they share a
hub, so the graph is bipartite node-hub and never needs the pairs within a hub:
a hub with a million members costs a million rows, not 10^12 pairs.

Each round pushes the least label from nodes to hubs and back (two grouped
minimums, which aggregate partially before the shuffle, so a huge hub is
cheap), then lets every node jump to its label's label (pointer jumping), which
cuts the number of rounds from the graph's diameter to about its logarithm.
Joins and minimums follow each other without a fixed
partitioning, so adaptive execution sizes the partitions and splits hubs and nodes
with very many members.  Rounds go on until no label changes.  Labels are
checkpointed each round into the session's checkpoint folder, so lineage stays short
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import scratch_root

log = logging.getLogger(__name__)


def connected_components(
    memberships: DataFrame,
    node: str = "node",
    hub: str = "hub",
    isolated: DataFrame | None = None,
) -> DataFrame:
    """Label every node with the least node id of its component.

    ``memberships`` has columns ``node`` and ``hub`` (nulls are ignored);
    ``isolated`` optionally lists further nodes (column ``node``) that may have
    no hub.  Returns ``node, component`` with one row per node.
    """
    spark = memberships.sparkSession
    scratch_root(spark)
    edges = (
        memberships.where(F.col(node).isNotNull() & F.col(hub).isNotNull())
        .select(F.col(node).alias("n"), F.col(hub).alias("h"))
        .distinct()
        .checkpoint()
    )
    nodes = edges.select("n")
    if isolated is not None:
        nodes = nodes.unionByName(isolated.select(F.col(node).alias("n")).where(F.col("n").isNotNull()))
    labels = nodes.distinct().withColumn("label", F.col("n")).checkpoint()

    for round_no in itertools.count(1):
        hub_labels = edges.join(labels, "n").groupBy("h").agg(F.min("label").alias("hl"))
        pushed = edges.join(hub_labels, "h").groupBy("n").agg(F.min("hl").alias("pl"))
        stepped = labels.join(pushed, "n", "left").select(
            "n", "label", F.least("label", F.coalesce("pl", "label")).alias("stepped")
        )
        parents = stepped.select(F.col("n").alias("stepped"), F.col("stepped").alias("jump"))
        new_labels = (
            stepped.join(parents, "stepped", "left")
            .select("n", "label", F.least("stepped", F.coalesce("jump", "stepped")).alias("new"))
            .checkpoint()
        )
        changed = new_labels.where(F.col("new") < F.col("label")).count()
        log.info("connected components round %d: %d labels changed", round_no, changed)
        labels = new_labels.select("n", F.col("new").alias("label"))
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def with_component_sizes(labels: DataFrame, component: str = "component") -> DataFrame:
    """Add the number of nodes sharing each component label."""
    sizes = labels.groupBy(component).agg(F.count("*").alias(f"{component}_size"))
    return labels.join(sizes, component)
