"""Connected components of an undirected graph given as an edge list.

Labels propagate as the least vertex id reachable so far.  Each round is a
join and a grouped ``min`` (partial aggregation before the shuffle); the
loop stops when a round changes no label.  Joins are sort-merge joins, so no
table passes through the driver, however small the optimizer takes it to be.  Each round's labels are cut from
their lineage with ``checkpoint()`` into the cluster's checkpoint folder, so
the plan does not grow with the rounds and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, group: str, vertex: str) -> DataFrame:
    """Edges that link every member of a group to the group's least member.

    A star keeps the group connected with one edge per member, never all
    pairs of a large group.
    """
    g = members.where(F.col(group).isNotNull()).select(group, vertex).distinct()
    hub = g.groupBy(group).agg(F.min(vertex).alias("_hub"))
    return g.join(hub.hint("merge"), group).where(F.col(vertex) != F.col("_hub")).select(
        F.col(vertex).alias("src"), F.col("_hub").alias("dst"))


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(vertex, component) for every vertex on an edge; component = least vertex id.

    Each round takes, for every vertex, the least of its own label, its
    neighbours' labels and its label's label (pointer jumping, which halves
    label chains).  The edge list and every round's labels are checkpointed,
    so rounds do not re-read the sources.  Raises if the labels have not
    settled after ``max_rounds`` rounds rather than return partial components.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")) \
        .select(F.col("src").alias("vertex"), "label").checkpoint()
    for _ in range(max_rounds):
        lab = labels.select(F.col("vertex").alias("_v"), F.col("label").alias("_l"))
        # No label is greater than its vertex, so a label's label never exceeds the label itself.
        asked = both.withColumn("_old", F.lit(None).cast(labels.schema["label"].dataType)).unionByName(
            labels.select(F.col("vertex").alias("src"), F.col("label").alias("dst"), F.col("label").alias("_old")))
        new = asked.join(lab.hint("merge"), asked["dst"] == lab["_v"]).groupBy(F.col("src").alias("vertex")).agg(
            F.min("_l").alias("label"), F.max("_old").alias("_old"))
        new = new.select("vertex", "label", (F.col("label") < F.col("_old")).alias("_moved")).checkpoint()
        labels = new.drop("_moved")
        if new.where("_moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
