"""Distributed connected components, computed without collecting any component into a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.storage.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given links (`node`, `other`), map each non-root `node` to its `root`, the smallest node in its component.

    In each iteration, a node redirects the edge to its smallest neighbour to that neighbour's own smallest
    neighbour (pointer jumping), and reassigns its other edges to its smallest neighbour. This halves path lengths,
    and iteration stops once every component is a star. Minima are partially aggregated before the shuffle, and both
    sides of each join are materialized, so adaptive query execution can split a skewed root's edges across tasks.
    """
    edges = _build_edges(links, F.col("node"), F.col("other"), moved=F.lit(True))
    while not edges.where("moved").isEmpty():
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "above"), "root", "left"
        )
        is_non_min = F.col("root") != F.col("lowest")
        src = F.when(is_non_min, F.col("lowest")).otherwise(F.col("node"))
        edges = _build_edges(
            joined,
            src,
            F.coalesce("above", "root"),
            moved=is_non_min | F.col("above").isNotNull(),
        )
    return edges.select("node", "root")


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id` to `nodes` (`node`, `first_id`): the smallest `first_id` in the connected component."""
    roots = connected_components(links)
    members = roots.unionByName(
        roots.select(F.col("root").alias("node"), "root").distinct()
    )
    members = materialize(members.join(nodes.select("node", "first_id"), "node"))
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labelled_nodes = nodes.join(
        members.join(component_ids, "root").select("node", "component_id"),
        "node",
        "left",
    )
    return labelled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def merge_labels(labels: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the task-local components of a row and its neighbours in place, keeping the smallest label."""
    merge_mask = np.zeros(len(labels), bool)
    merge_mask[labels[neighbours]] = merge_mask[labels[row]] = True
    labels[merge_mask[labels]] = merge_mask.argmax()


def _build_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return materialize(
        df.where(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    )
