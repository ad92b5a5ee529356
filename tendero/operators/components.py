"""Connected components of a graph given as an edge table.

Labels start as the vertex id and repeatedly take the smallest label among a
vertex and its neighbours. After each such step every vertex also takes its
label's own label (pointer jumping), which shortens long chains to a number
of rounds near the logarithm of their length rather than their length. Each
round is two joins and grouped minima (partial minima before the shuffle),
checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats one round. Labels only decrease, so an unchanged
label sum means the labels have settled; the sum is taken as a 38-digit
decimal so that 64-bit ids cannot overflow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.session import checkpoint_root


def star_edges(members: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Link every member of a key group to the group's smallest id.

    A group of n members yields n - 1 edges rather than all n(n-1)/2 pairs,
    and a very large group is reduced by partial minima before any shuffle.
    """
    keyed = members
    for c in key_cols:
        keyed = keyed.where(F.col(c).isNotNull())
    roots = keyed.groupBy(*key_cols).agg(F.min(id_col).alias("__root"))
    return (
        keyed.join(roots, key_cols)
        .where(F.col(id_col) != F.col("__root"))
        .select(F.col(id_col).alias("src"), F.col("__root").alias("dst"))
        .distinct()
    )


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, component) where component is the smallest id connected to ``id``."""
    checkpoint_root(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    labels = vertices.select(F.col(id_col).alias("v"), F.col(id_col).alias("label")).distinct().checkpoint(eager=True)
    total = _label_sum(labels)
    while True:
        offered = both.join(labels, both.src == labels.v).select(F.col("dst").alias("v"), "label")
        stepped = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        # A label is a vertex of the same component, so its own label may be taken too.
        parent = stepped.select(F.col("v").alias("p"), F.col("label").alias("p_label"))
        labels_next = (
            stepped.join(parent, stepped.label == parent.p, "left")
            .select("v", F.least("label", F.coalesce("p_label", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        new_total = _label_sum(labels_next)
        labels = labels_next
        if new_total == total:
            return labels.select(F.col("v").alias(id_col), F.col("label").alias("component"))
        total = new_total
