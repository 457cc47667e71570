"""Connected components of a graph that is only ever held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each end of ``links(a, b)``: the smallest id it is connected with.

    Each pass gives a node the smallest label of its neighbours and then that label's own
    label, so chains shorten by more than half a pass.  A pass is written before the next
    one reads it.  Joins read tables on both sides, so adaptive execution can split a node
    with very many links.
    """
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    ends = staged(links.select(both_ways.alias("link")).select("link.*").distinct(), "links")
    labels = staged(ends.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = ends.join(labels.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(
            F.min("component").alias("near"))
        # A neighbour's neighbour is the node itself, so its own label is among those it is offered.
        passed = staged(near.join(labels, "id").select(
            "id", F.least("near", "component").alias("component"), F.col("component").alias("before")), "labels")
        roots = passed.select(F.col("id").alias("component"), F.col("component").alias("root"))
        jumped = staged(passed.join(roots, "component").select(
            "id", F.col("root").alias("component"), (F.col("root") != F.col("before")).alias("moved")), "labels")
        labels = jumped.select("id", "component")
        if jumped.where("moved").isEmpty():
            return labels
