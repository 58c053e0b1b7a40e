"""K-means segmentation of clusters by size, as a basis for standard builds."""

import json
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    col,
    count,
    from_json,
    lit,
    ln,
    log1p,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from fleetgauge.functions.numbers import exact_sum
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.plans.compute.inventory import get_audited_clusters
from fleetgauge.plans.models.features import compute_z_scores
from fleetgauge.workspace import materialize

_SIZE_COLUMNS = ("host_count", "vm_count", "memorysize")
_FEATURE_COLUMNS = ("hosts_score", "vms_score", "memory_score")
_DECIMALS = 6

Centroids = list[tuple[float, ...]]

log = logging.getLogger(__name__)


def segment_clusters_by_size(
    audit: DataFrame,
    num_segments: int = 6,
    seed: int = 0,
    tolerance: float = 0.01,
    max_iterations: int = 300,
) -> DataFrame:
    """Segment the audited clusters by k-means on standardized log host count, log VM count and host memory.

    Segments are numbered from smallest to largest. ``centre_distance`` is a cluster's distance from its
    segment mean, in standard deviations. Initialization is hash-based and sums are exact, so assignments do
    not depend on partitioning. Fitting stops once no centroid moves by more than ``tolerance``, or with a
    warning after ``max_iterations``.
    """
    audited = get_audited_clusters(audit).withColumnRenamed("MemorySize", "memorysize")
    clusters = materialize(
        audited.filter(all_not_null("memorysize")).select(
            "cluster_name", *_SIZE_COLUMNS
        )
    )
    measures = dict(
        zip(_FEATURE_COLUMNS, (ln("host_count"), log1p("vm_count"), col("memorysize")))
    )
    points = clusters.withColumns(compute_z_scores(clusters, measures))

    # Fit on distinct sizes weighted by count, since their cardinality grows far more slowly than the fleet.
    weighted_points = materialize(
        points.groupBy(*_SIZE_COLUMNS, *_FEATURE_COLUMNS).agg(
            count("*").alias("clusters")
        )
    )
    centroids = _refine_centroids(
        weighted_points,
        _init_centroids(weighted_points, num_segments, seed),
        tolerance,
        max_iterations,
    )

    assignments = points.withColumn(
        "segment", _find_nearest_centroid(sorted(centroids, key=sum))["segment"]
    )
    segment_means = assignments.groupBy("segment").agg(
        *(avg(feature).alias(f"mean_{feature}") for feature in _FEATURE_COLUMNS)
    )
    distance = sqrt(
        sum(
            (col(feature) - col(f"mean_{feature}")) ** 2 for feature in _FEATURE_COLUMNS
        )
    )
    # Safe to broadcast: there is only one row per segment.
    with_means = assignments.join(broadcast(segment_means), "segment")
    return with_means.select(
        "cluster_name", *_SIZE_COLUMNS, "segment", distance.alias("centre_distance")
    )


def _init_centroids(points: DataFrame, num_segments: int, seed: int) -> Centroids:
    """Initialize with k-means++, sampling by hash-based exponential keys weighted by count and squared distance."""
    centroids: Centroids = []
    for iteration in range(num_segments):
        weight = col("clusters") * (
            _find_nearest_centroid(centroids)["squared_distance"] if centroids else 1
        )
        uniform = (
            pmod(xxhash64(lit(seed), lit(iteration), *_SIZE_COLUMNS), lit(2**52)) + 1
        ) / 2**52
        centroids += map(
            tuple,
            points.filter(weight > 0)
            .orderBy(-ln(uniform) / weight, *_SIZE_COLUMNS)
            .select(*_FEATURE_COLUMNS)
            .take(1),
        )
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: Centroids, tolerance: float, max_iterations: int
) -> Centroids:
    """Refine centroids with Lloyd's algorithm. A centroid with no assigned points is left unchanged."""
    means = [
        exact_sum(col(feature) * col("clusters"), _DECIMALS) / F.sum("clusters")
        for feature in _FEATURE_COLUMNS
    ]
    for _ in range(max_iterations):
        updated = {
            row[0]: row[1:]
            for row in points.groupBy(_find_nearest_centroid(centroids)["segment"])
            .agg(*means)
            .collect()
        }
        previous, centroids = centroids, [
            updated.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]
        if all(math.dist(*pair) <= tolerance for pair in zip(previous, centroids)):
            return centroids
    log.warning(
        "The size segments had not converged after %d iterations", max_iterations
    )
    return centroids


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the ``squared_distance`` to the nearest centroid and its index as ``segment``."""

    def build_distance_struct(centroid: Column, index: Column) -> Column:
        squared_distance = sum(
            (col(feature) - centroid[position]) ** 2
            for position, feature in enumerate(_FEATURE_COLUMNS)
        )
        return struct(
            squared_distance.alias("squared_distance"), index.alias("segment")
        )

    # Pass the centroids as one literal so codegen does not inline them and the code is compiled only once.
    return array_min(
        transform(
            from_json(lit(json.dumps(centroids)), "array<array<double>>"),
            build_distance_struct,
        )
    )
