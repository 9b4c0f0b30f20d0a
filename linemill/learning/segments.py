"""Usage segmentation: k-means clustering of phones by mean upload and download size."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    lit,
    struct,
)

from linemill.functions.numbers import checked_sum, log_scale
from linemill.sinks.tables import write_table

USAGE_FEATURES = ["up_level", "down_level"]

GRID_STEPS = 64

# Convergence tolerance: stop when updating the centroids would reduce the sum of squared distances
# by less than this fraction.
MIN_GAIN = 1e-4

_DISTANCE_EPSILON = 1e-9


def compute_usage_features(records: DataFrame) -> DataFrame:
    """Compute each phone's mean upload and download per record, on a log scale."""
    return records.groupBy("phone").agg(
        log_scale(checked_sum("up_flow") / count("*")).alias("up_level"),
        log_scale(checked_sum("down_flow") / count("*")).alias("down_level"),
    )


@dataclass(frozen=True)
class UsageSegments:
    """A k-means model with centroids sorted by upload level, so segment ids are stable across runs."""

    centres: list[list[float]]

    @classmethod
    def learn(
        cls, features: DataFrame, k: int = 4, num_restarts: int = 64
    ) -> "UsageSegments":
        """Fit k-means on all phones, starting from the best of ``num_restarts`` initializations.

        A few outliers, such as those from corrupt lines, cause about half of the initializations
        to converge to a poor local optimum. Restarts therefore run on a small grid summary, where
        dozens cost less than one extra pass over the data. Each subsequent iteration scans
        ``features`` and reduces the sum of squared distances by at least `MIN_GAIN`, which
        guarantees convergence.
        """
        cells = _aggregate_to_grid(features)
        if not len(cells):
            return cls([])
        centroids = _find_initial_centers(cells[:, :2], cells[:, 2], k, num_restarts)
        while True:
            model = cls(sorted(centroids))
            segments = model._describe_segments(features)
            centroids = [segment.mean for segment in segments]
            max_distance, *farthest_point = max(
                segment.farthest for segment in segments
            )
            gain = sum(
                s.size * math.dist(s.mean, model.centres[s.segment]) ** 2
                for s in segments
            )
            if len(centroids) < k and max_distance > _DISTANCE_EPSILON:
                centroids.append(farthest_point)
            elif max_distance <= _DISTANCE_EPSILON or gain <= MIN_GAIN * sum(
                s.spread for s in segments
            ):
                return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UsageSegments":
        """Load a model written by `save`."""
        return cls(spark.read.parquet(str(path)).first().centres)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        centroids = lit(self.centres).cast("array<array<double>>").alias("centres")
        write_table(spark.range(1, numPartitions=1).select(centroids), path)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment`` of the nearest centroid. Also works for phones unseen in training."""
        distances = self._distances()
        nearest = array_position(distances, array_min(distances)) - 1
        return features.withColumn("segment", nearest.cast("int"))

    def _distances(self) -> Column:
        up, down = map(col, USAGE_FEATURES)
        distances = (
            hypot(up - centroid[0], down - centroid[1]) for centroid in self.centres
        )
        return array(*distances).cast("array<double>")

    def _describe_segments(self, features: DataFrame) -> list[Row]:
        return (
            self.assign(features)
            .withColumn("distance", array_min(self._distances()))
            .groupBy("segment")
            .agg(
                count("*").alias("size"),
                array(*map(avg, USAGE_FEATURES)).alias("mean"),
                F.sum(F.pow("distance", 2)).alias("spread"),
                F.max(struct("distance", *USAGE_FEATURES)).alias("farthest"),
            )
            .collect()
        )


def _aggregate_to_grid(features: DataFrame) -> np.ndarray:
    """Collect the feature means and phone count per grid cell (at most a few thousand rows)."""
    (max_range,) = features.agg(
        greatest(*(F.max(name) - F.min(name) for name in USAGE_FEATURES))
    ).first()
    cell_size = max(max_range or 0, _DISTANCE_EPSILON) / GRID_STEPS
    cells = features.groupBy(
        [floor(col(name) / cell_size) for name in USAGE_FEATURES]
    ).agg(array(*map(avg, USAGE_FEATURES), count("*")).alias("cell"))
    return np.array(sorted(row.cell for row in cells.collect()))


def _find_initial_centers(
    points: np.ndarray, weights: np.ndarray, k: int, num_restarts: int
) -> list:
    """Return the lowest-cost centroids from ``num_restarts`` runs of weighted k-means++."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids):
        return ((points - np.array(centroids)[:, None]) ** 2).sum(axis=2)

    def run_kmeans():
        centroids, sampling_weights = [], weights
        while len(centroids) < k and sampling_weights.any():
            centroids.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        prev_cost = math.inf
        while (
            cost := weights @ (distances := squared_distances(centroids)).min(axis=0)
        ) < prev_cost:
            nearest = distances.argmin(axis=0)
            member_weights = (nearest == np.unique(nearest)[:, None]) * weights
            prev_cost = cost
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return cost, centroids.tolist()

    return min(run_kmeans() for _ in range(num_restarts))[1]
