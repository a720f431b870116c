"""Cluster bins into segments by contents and activity, regardless of bin type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    lit,
    stddev_pop,
    struct,
)

from bintally.models.classifier import log_scale
from bintally.workspace.scratch import eager_checkpoint

FEATURES = ("line_count", "total_pieces", "touch_count", "idle_days")


def segment_bins(bins: DataFrame, segment_count: int, seed: int = 0) -> DataFrame:
    """Cluster the bins by k-means on their log-scaled, standardised features.

    Adds ``segment_no``, numbered from 1 in descending order of the centroid's ``touch_count``.
    """
    bins = eager_checkpoint(bins.select("bin", *FEATURES))
    scaled_features = _standardise_features(bins)
    if scaled_features is None:
        return bins.withColumn("segment_no", lit(1))
    feature_vectors = bins.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    model = KMeans(k=segment_count, seed=seed, maxIter=100, tol=0.01).fit(
        feature_vectors
    )

    touch_count_idx = FEATURES.index("touch_count")
    centroids = sorted(
        model.clusterCenters(), key=lambda centroid: -centroid[touch_count_idx]
    )
    distances = [
        sum(
            (value - mean) ** 2
            for value, mean in zip(scaled_features, centroid.tolist())
        )
        for centroid in centroids
    ]
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    with_distances = bins.withColumn("distances", array(*distances))
    return with_distances.select(*bins.columns, nearest_segment.alias("segment_no"))


def _standardise_features(bins: DataFrame) -> list[Column] | None:
    """Return z-scores of the log-scaled features (0 if constant), or None if all are constant."""
    log_features = [log_scale(name) for name in FEATURES]
    moments = bins.agg(
        *(struct(avg(x), F.round(stddev_pop(x), 9)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return None
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
