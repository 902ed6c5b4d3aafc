"""Cluster vessel-days by speed distribution to identify typical daily behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize

SPEED_CLASSES_BY_SHARE = {
    "anchored_share": ["anchored"],
    "slow_share": ["slow_movement"],
    "normal_share": ["normal_transit"],
    "fast_share": ["fast_transit", "high_speed"],
}


def daily_shares(tracks: DataFrame) -> DataFrame:
    """Compute the fraction of plausible legs in each speed band, per vessel and day."""
    movement_class = F.col("movement_classification")
    return (
        tracks.filter(
            movement_class.isin(
                [
                    name
                    for classes in SPEED_CLASSES_BY_SHARE.values()
                    for name in classes
                ]
            )
        )
        .groupBy("mmsi", F.expr("date(position_timestamp) AS activity_date"))
        .agg(
            *(
                F.avg(movement_class.isin(classes).cast("int")).alias(share)
                for share, classes in SPEED_CLASSES_BY_SHARE.items()
            )
        )
    )


def cluster_days(tracks: DataFrame, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each vessel-day from :func:`daily_shares`."""
    vessel_days = materialize(daily_shares(tracks), "vessel-days")
    if vessel_days.isEmpty():
        return vessel_days.withColumn("cluster_id", F.lit(0))
    features = VectorAssembler(
        inputCols=list(SPEED_CLASSES_BY_SHARE), outputCol="features"
    ).transform(vessel_days)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).drop("features")


def cluster_centres(clustered_days: DataFrame) -> DataFrame:
    """Return the mean speed shares and vessel-day count for each cluster."""
    means = (F.avg(share).alias(share) for share in SPEED_CLASSES_BY_SHARE)
    return clustered_days.groupBy("cluster_id").agg(
        *means, F.count("*").alias("vessel_days")
    )
