"""Build duplicate clusters from similarity edges between distinct content values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tieout.scale.graphs import connected_components
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage


def assign_cluster_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in multi-row clusters, with `leader` set to the cluster's minimum.

    Each input `node` represents `copies` rows with identical content, and `leader` is the minimum
    among those rows. Each edge `(a, b)` connects two nodes.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    clustered = joined.filter(col("component").isNotNull() | (col("copies") > 1))
    clustered = stage(clustered.withColumn("component", coalesce("component", "node")))
    leaders = clustered.groupBy("component").agg(
        F.min("leader").alias("leader"), count("*").alias("nodes")
    )
    lookup = LookupTable(leaders, "component", values=["leader"], counted_by="nodes")
    return lookup.attach(clustered.drop("leader")).drop("component")
