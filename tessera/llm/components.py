"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import spread_join
from tessera.session import materialize, new_work_path, remove_work_path


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs, in either order).

    A component is named by its smallest node. Each round takes the smallest name among a node's
    neighbours and then follows names to their own names, so chains shrink by half or more.
    Rounds are stored, which keeps the plan short and survives lost executors; only the last one stays.
    """
    spark = edges.sparkSession
    links_path, names_path = new_work_path(spark, "edges"), new_work_path(spark, "names")
    links = materialize(
        edges.where("a <> b").select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct(),
        links_path,
    )
    names = materialize(
        links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
        names_path,
    )
    while True:
        near = links.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near")
        )
        lower = names.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        own = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        former, names_path = names_path, new_work_path(spark, "names")
        jumped = materialize(
            spread_join(lower, own, ["component"]).select("node", "old", F.col("further").alias("component")), names_path
        )
        remove_work_path(spark, former)
        names = jumped.select("node", "component")
        if jumped.where("old <> component").isEmpty():
            remove_work_path(spark, links_path)
            return names
