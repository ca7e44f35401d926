"""Connected components of an undirected graph by minimum-label propagation.

Every node starts with the least id among itself and its neighbours as label and
repeatedly takes the least label of its neighbours, then the label of its
label (pointer jumping, which shortens long chains quickly), until no label
changes.  Each round is written to the shared folder by one job, which also
counts the changes; a long run neither grows its plan nor loses finished rounds
when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cowatch.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component, size`` for every node of ``edges`` (``src``, ``dst``) with a link to another.

    ``component`` is the least node id in the node's component.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    both = F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    links = written(edges.where("src <> dst").select(both).distinct(), "links")
    labels = written(links.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("label")), "labels-0")
    changes, rounds = 1, 0
    while changes:
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        least = (labels.select("node", "label", F.col("label").alias("old")).unionByName(offered, allowMissingColumns=True)
                       .groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old")))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = least.join(hop, "label", "left").select("node", F.least("label", "further").alias("label"), "old")
        seen, rounds = Observation(), rounds + 1
        counted = moved.observe(seen, F.count(F.when(F.col("label") < F.col("old"), 1)).alias("changes"))
        labels = written(counted.select("node", "label"), f"labels-{rounds}")
        changes = seen.get["changes"]
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
