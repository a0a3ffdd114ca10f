"""Linear-time verification of all pairwise links within a dense cluster of vectors.

Angular distance satisfies the triangle inequality, so vectors within half the threshold angle of a common centroid
are all linked to each other. They form a clique and need no pairwise comparison.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup
from ebbline.storage.scratch import keeps_only_result, materialize

# Well above cosine rounding error. Vectors within this margin of the boundary are excluded and compared individually.
_MARGIN = 1e-9
# Fixed-point scale factor. Centroids are summed as integers so that the result does not depend on row order.
_GRID = 1 << 20


@keeps_only_result
def find_cliques(
    members: DataFrame, crowd: Sequence[str], threshold: float
) -> DataFrame:
    """Find the `members` (`node`, `embedding`, `copies`) close to their cluster's centroid, grouping by `crowd`.

    Returns each such `node` with its `clique` (the smallest node id) and `links` (total copies of the other nodes
    in the clique). Vectors must be finite, non-zero and of equal dimension within a cluster. A cluster with a zero
    centroid has no clique.
    """
    normalized = materialize(
        members.select(
            *crowd,
            "node",
            "copies",
            _normalize_vector(F.col("embedding")).alias("unit")
        )
    )
    exploded = normalized.select(*crowd, F.posexplode("unit").alias("axis", "part"))
    sums = exploded.groupBy(*crowd, "axis").agg(
        F.sum((F.col("part") * _GRID).cast("long")).alias("total")
    )
    centroid = _normalize_vector(
        F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    ).alias("centre")
    centroids = materialize(sums.groupBy(*crowd).agg(centroid))

    is_close = (
        _dot(F.col("unit"), F.col("centre")) >= math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    clique_nodes = materialize(
        join_lookup(normalized, centroids, crowd)
        .where(is_close)
        .select(*crowd, "node", "copies")
    )
    totals = materialize(
        clique_nodes.groupBy(*crowd).agg(
            F.min("node").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return join_lookup(clique_nodes, totals, crowd).selectExpr(
        "node", "clique", "total - copies as links"
    )


def _normalize_vector(vector: Column) -> Column:
    """L2-normalise a vector, max-abs scaling it first to avoid overflow and underflow. A zero vector yields nulls."""
    vector = vector.cast("array<double>")
    scaled = _divide_vector(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return _divide_vector(scaled, F.sqrt(_dot(scaled, scaled)))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: F.try_divide(x, y)
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
