"""Connected communities of the message contact graph.

Min-label propagation with pointer jumping: every user starts with the
smallest id among itself and its neighbours; each round takes the smallest
label among the neighbours and then the label of that label.  Labels only
decrease and stay inside the component, so at the fixed point each user holds
its component's smallest id.  Each round is a few joins and one aggregation;
its result is checkpointed to the shared folder so lineage stays one round
long and a lost executor costs one round at most.

The joins sort both sides.  A broadcast of even a few labels takes up to 64 MB
in Spark's driver, and the tables of many rounds would pile up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.runtime import Scratch, materialize


def undirected_edges(pairs: DataFrame, left: str = "user_left", right: str = "user_right") -> DataFrame:
    """Both directions of every pair of two different users, once each."""
    p = pairs.where(F.col(left) != F.col(right)).select(F.col(left).alias("src"), F.col(right).alias("dst"))
    return p.unionByName(p.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``user_id, component_id`` for every node of ``edges`` (``src, dst``, both directions).

    Rounds go on until no label moves; labels only fall, so the loop ends by itself.
    Only the final labels stay on disk.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        edges = scratch.keep(edges)
        labels = scratch.keep(edges.groupBy("src").agg(F.min("dst").alias("m")).select(
            F.col("src").alias("node"), F.least("src", "m").alias("label")
        ))
        moved = True
        while moved:
            offered = edges.join(labels.withColumnRenamed("node", "src").hint("merge"), "src").groupBy("dst").agg(
                F.min("label").alias("offer")
            ).withColumnRenamed("dst", "node")
            stepped = scratch.keep(labels.join(offered.hint("merge"), "node", "left").select(
                "node",
                F.col("label").alias("old"),
                F.least("label", F.coalesce("offer", "label")).alias("label"),
            ))
            target = stepped.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
            jumped = scratch.keep(stepped.join(target.hint("merge"), stepped.label == target.t_node, "left").select(
                "node", "old", F.least("label", F.coalesce("t_label", "label")).alias("label")
            ))
            moved = not jumped.where(F.col("label") != F.col("old")).isEmpty()
            scratch.drop(stepped)
            scratch.drop(labels)
            labels = jumped
        return materialize(labels.select(F.col("node").alias("user_id"), F.col("label").alias("component_id")))
