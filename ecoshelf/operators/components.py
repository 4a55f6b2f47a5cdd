"""Connected components of a bipartite node-to-key graph, as iterated DataFrame joins.

Nodes (for example product links) are joined through shared keys (for example a canonical title and volume).
The graph is never expanded into node pairs: every round sends each node's label to its keys and back, taking the
minimum. A node that finds a smaller label also passes it to the node that was its old label, and then every node takes
its label's label, so that chains settle in few rounds whatever the order of their ids.
Minimum aggregates combine in the map tasks, so a key shared by a third of all nodes costs one row per task.
The edge list and each round's labels are written to the shared folder and read back, cutting lineage so that
a lost executor only repeats the current round and no round recomputes the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``link``; ``edges`` has ``link`` and ``product``. Returns ``link, group_link``.
    Nodes without edges are their own group.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    edges = stored(edges.select("link", "product").distinct(), "edges")
    labels = stored(nodes.select("link").distinct().withColumn("group_link", F.col("link")), "labels_0")
    round_no = 0
    while True:
        round_no += 1
        by_key = edges.join(labels, "link").groupBy("product").agg(F.min("group_link").alias("key_label"))
        offered = edges.join(by_key, "product").groupBy("link").agg(F.min("key_label").alias("offer"))
        found = labels.join(offered, "link").where("offer < group_link")
        found = stored(found.select("link", "group_link", "offer"), f"found_{round_no}")
        if found.isEmpty():
            return labels
        passed = found.select("link", "offer").unionByName(found.select(F.col("group_link").alias("link"), "offer"))
        passed = passed.groupBy("link").agg(F.min("offer").alias("offer"))
        stepped = labels.join(passed, "link", "left").select(
            "link", F.least("group_link", F.coalesce("offer", "group_link")).alias("group_link")
        )
        stepped = stored(stepped, f"stepped_{round_no}")
        hop = stepped.select(F.col("link").alias("_via"), F.col("group_link").alias("_hop"))
        jumped = stepped.join(hop, stepped.group_link == hop._via, "left").select(
            "link", F.least("group_link", F.coalesce("_hop", "group_link")).alias("group_link")
        )
        labels = stored(jumped, f"labels_{round_no}")
