"""Connected components, computed within a task for small adjacency matrices or across the cluster for edge lists."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from safetylake.operators.lookup import salted_join
from safetylake.session import materialize


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``member`` to a smaller ``peer``, map each member to the smallest node in its component.

    The smallest node itself has no output row. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), which never increase the edge count and shorten paths geometrically. Each iteration is materialised, and
    the join is salted to handle skew: the smallest node of a large component becomes the peer of all the others.
    """
    while True:
        parents = edges.groupBy(col("member").alias("key")).agg(
            F.min("peer").alias("parent")
        )
        joined = salted_join(
            edges, parents.withColumnRenamed("key", "peer"), ["peer"], "member", "left"
        )
        large_star = joined.selectExpr(
            "member", "coalesce(parent, peer) AS peer", "parent IS NOT NULL AS moved"
        )
        small_star = large_star.withColumn(
            "least", F.min("peer").over(Window.partitionBy("member"))
        ).selectExpr(
            "IF(peer = least, member, peer) AS member",
            "least AS peer",
            "moved OR peer != least AS moved",
        )
        updated_edges = materialize(
            small_star.groupBy("member", "peer").agg(bool_or("moved").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
