"""Weighted k-means whose result does not depend on how the points are partitioned.

Random draws are derived from hashes of the points, and sums use decimals, so they do not depend on
row order. Each iteration is one parallel aggregation that collects one row per centroid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = list[float]

_EXACT_DECIMAL_TYPE = "decimal(16,12)"
_HASH_BITS = 52


def weighted_mean(value: Column | str) -> Column:
    """Return the mean of ``value`` weighted by the ``weight`` column, for values below 10,000."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast(_EXACT_DECIMAL_TYPE) * F.col("weight")).cast(
        "double"
    ) / F.sum("weight")


def squared_distances(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return an array of a row's squared distances to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return the zero-based index of a row's nearest centroid. Ties go to the lowest index."""
    distances = squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centres(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.002
) -> list[Centroid]:
    """Fit at most ``k`` centroids to distinct points with a ``weight``, and return them sorted.

    Lloyd's algorithm stops once the relative drop in mean squared distance is below ``tolerance``.
    """
    centroids = _init_centroids(points, features, k)
    cost = float("inf")
    while centroids:
        distance = F.array_min(squared_distances(features, centroids))
        clusters_df = points.groupBy(nearest_centroid(features, centroids)).agg(
            F.array(*map(weighted_mean, features)).alias("centre"),
            (weighted_mean(distance) * F.sum("weight")).alias("cost"),
        )
        cluster_rows = sorted(clusters_df.select("centre", "cost").collect())
        previous_cost = cost
        cost = sum(row.cost for row in cluster_rows)
        centroids = [row.centre for row in cluster_rows]
        if cost >= previous_cost * (1 - tolerance):
            break
    return centroids


def _init_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> list[Centroid]:
    """Seed with k-means++, sampling by weight times squared distance to the nearest centroid."""
    centroids = []
    for iteration in range(k):
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(iteration), *features), 64 - _HASH_BITS
        )
        exponential_draw = -F.log((hash_bits + 1) / 2.0**_HASH_BITS)
        distance = (
            F.array_min(squared_distances(features, centroids))
            if centroids
            else F.lit(1.0)
        )
        sort_keys = [
            F.try_divide(exponential_draw, F.col("weight") * distance),
            *features,
        ]
        sampled_point = (
            points.filter(distance > 0).orderBy(*sort_keys).select(*features).first()
        )
        if sampled_point is None:
            break
        centroids.append(list(sampled_point))
    return centroids
