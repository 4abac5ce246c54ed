"""Connected components of a bipartite node-hub graph, as iterative DataFrame joins.

Nodes (here devices) are linked through shared hubs (an advertising id, an account). Links
are never expanded into node pairs, which would be quadratic in a hub's size: each round
every hub takes the smallest label of its nodes (a partial ``min`` aggregate, so a hub shared
by a huge number of nodes is reduced map-side), every node takes the smallest label of its
hubs, and then every node jumps to its label's label (pointer jumping), which roughly halves
the remaining distance to the component minimum each round. Labels only ever decrease and
stay inside the component; at the fixpoint every node carries the smallest node id of its
component. Each half round is written once to a table in the checkpoint folder and the one before
is deleted, so a lost executor recomputes at most half a round and the disk holds one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize, release


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "did",
                         hub: str = "hub", out: str = "group_id") -> DataFrame:
    """``(node, out)``: each node with the smallest node id of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``(node, hub)`` rows. Nodes without edges
    are their own component. Runs until no label changes.
    """
    edges = materialize(edges.select(node, hub).distinct(), "component_edges")
    labels = materialize(nodes.select(node).distinct().withColumn("label", F.col(node)),
                         "component_labels")
    while True:
        hub_min = edges.join(labels, node).groupBy(hub).agg(F.min("label").alias("hub_label"))
        via_hub = edges.join(hub_min, hub).groupBy(node).agg(F.min("hub_label").alias("cand"))
        stepped = materialize(
            labels.join(via_hub, node, "left")
            .select(node, F.col("label").alias("old"),
                    F.least("label", F.coalesce("cand", "label")).alias("label")),
            "component_step")
        # Few labels are left after the first rounds, each with many nodes: one row per label.
        target = (stepped.join(stepped.select(F.col("label").alias(node)).distinct(), node)
                  .select(F.col(node).alias("label"), F.col("label").alias("next")))
        following = materialize(
            stepped.join(target, "label", "left")
            .select(node, F.least("label", F.coalesce("next", "label")).alias("label"), "old"),
            "component_labels")
        release(labels, stepped)
        labels = following
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            release(edges)
            return labels.select(node, F.col("label").alias(out))
