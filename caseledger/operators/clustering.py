"""K-means clustering that returns exactly k clusters whenever there are enough distinct points."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)

from caseledger.functions.vectors import elementwise_mean, l2_norm
from caseledger.operators.skew import join_dimension
from caseledger.sources.scratch import materialize


def cluster(
    points_df: DataFrame, key_col: str, vector_col: str, k: int, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` (the cluster's smallest key) and the ``distance`` to its centroid."""
    points_df = materialize(points_df)
    assigned_df = points_df.withColumn("cluster", lit(0))
    if k > 1 and not points_df.isEmpty():
        features_df = points_df.withColumn("features", array_to_vector(col(vector_col)))
        k_means = KMeans(predictionCol="cluster", k=k, seed=seed, maxIter=200, tol=1e-3)
        assigned_df = k_means.fit(features_df).transform(features_df).drop("features")

    distance = l2_norm(zip_with(vector_col, "mean", lambda x, mean: x - mean))
    while True:
        centroids_df = _compute_centroids(assigned_df, key_col, vector_col)
        distances_df = join_dimension(
            assigned_df, centroids_df, ["cluster"], "inner", key_col
        )
        distances_df = distances_df.withColumn("distance", distance)
        used_labels, can_split = centroids_df.agg(
            collect_list("cluster"), bool_or("divisible")
        ).first()
        if len(used_labels) == k or not can_split:
            return distances_df.select(*points_df.columns, "cluster_id", "distance")

        # K-means left a cluster empty: reassign the farthest point and all its duplicates to it.
        farthest_df = distances_df.filter("divisible").agg(
            max_by(vector_col, struct("distance", key_col))
        )
        unused_label = min(set(range(k)) - set(used_labels))
        new_label = when(
            col(vector_col) == farthest_df.scalar(), unused_label
        ).otherwise(col("cluster"))
        assigned_df = materialize(assigned_df.withColumn("cluster", new_label))


def _compute_centroids(
    assigned_df: DataFrame, key_col: str, vector_col: str
) -> DataFrame:
    return materialize(
        assigned_df.groupBy("cluster").agg(
            F.min(key_col).alias("cluster_id"),
            elementwise_mean(vector_col).alias("mean"),
            (F.min(vector_col) != F.max(vector_col)).alias("divisible"),
        )
    )
