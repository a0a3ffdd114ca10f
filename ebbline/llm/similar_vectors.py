"""Cluster near-duplicate embeddings using a pivot-permutation index.

1. Deduplicate identical vectors into a single node with a copy count.
2. Add each node to its inverted lists with its nearest pivots, but without its vector. Nodes in a long list are
   verified against their centre, and those close to it form a clique whose edges need no pairwise comparison.
3. Split long lists into blocks. Each pair of blocks forms a tile, unless both hold only the list's largest clique.
4. Shuffle a vector to a tile only if its node shares enough pivots with another node there. The task verifies cosine
   similarities and, instead of listing all pairs, returns each node's link count and one edge that keeps it connected.

Inner nodes (those too close to the index's centre) are linked to each other by the same steps on an uncentred index.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.cliques import find_cliques
from ebbline.llm.components import merge_labels, assign_component_ids
from ebbline.llm.pivots import PivotIndex, PivotSettings, pairwise_cosines
from ebbline.llm.ragged import as_lists, as_matrix
from ebbline.operators.joins import join_lookup
from ebbline.storage.scratch import keeps_only_result, materialize

# Approximate maximum number of nodes per block of an inverted list. Each task holds one or two blocks.
BLOCK_NODES = 512

# Sentinel clique id for inner nodes, so that the centred index does not compare them with each other.
_INNER = -1
_LIST = ["dimensions", "list"]
_TILE = [*_LIST, "low", "high"]
_PLACED = "dimensions int, list int, low long, high long, block long, node long"


@keeps_only_result
def find_similar_vectors(
    vectors: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows found at or above the similarity threshold, including identical vectors and duplicate
    rows. `component_id` is the smallest `vec_id` in the connected component, and `kept` is true if it is the row's own id.
    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    lengths are never linked. Rows with a null id are linked as usual, but never supply the component id.
    """
    all_finite = "forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    is_valid = F.expr(
        f"coalesce({all_finite} and exists(embedding, x -> x != 0), false)"
    )
    digest = F.struct(
        F.xxhash64("embedding"), F.xxhash64(F.size("embedding"), F.reverse("embedding"))
    ).alias("digest")
    valid_rows = vectors.where(is_valid).select("vec_id", "embedding", digest)
    aggregates = F.first("embedding").alias("embedding"), F.min("vec_id").alias(
        "first_id"
    )
    deduplicated = valid_rows.groupBy("digest").agg(
        *aggregates, F.count("*").alias("copies")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    n_nodes = nodes.count()
    edges = _find_edges(
        nodes,
        settings.index_for(
            n_nodes, _sample_vectors(nodes, n_nodes, settings.sample_size)
        ),
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(nodes.drop("embedding"), edges).join(
        link_counts, "node", "left"
    )
    n_links = "coalesce(links, 0) + copies - 1 as n_links"
    clustered = valid_rows.join(components, "digest").selectExpr(
        "vec_id", n_links, "component_id"
    )
    invalid_rows = vectors.where(~is_valid).selectExpr(
        "vec_id", "0L as n_links", "vec_id as component_id"
    )
    return clustered.unionByName(invalid_rows).selectExpr(
        "*", "vec_id <=> component_id as kept"
    )


def _sample_vectors(nodes: DataFrame, n_nodes: int, size: int) -> np.ndarray | None:
    """Sample about `size` vectors deterministically by digest, keeping only those of the most common length."""
    sample = (
        nodes.where(F.pmod(F.xxhash64("digest"), F.lit(max(n_nodes, 1))) < size)
        .orderBy("digest")
        .limit(2 * size)
    )
    vectors = sample.select("embedding").toArrow()["embedding"]
    lengths = pc.list_value_length(vectors)
    return (
        as_matrix(vectors.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"])))
        if len(vectors)
        else None
    )


def _find_edges(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Return each linked `node` per clique or tile, with its `links` count there and an `other` node of its component."""
    schema = (
        "node long, dimensions int, nearest array<short>, lists array<int>, clique long"
    )
    signatures = materialize(
        nodes.select("node", "embedding").mapInArrow(partial(_describe, index), schema)
    )
    inner_signatures = signatures.where(F.col("clique") == _INNER)
    if not index.centre.size or inner_signatures.isEmpty():
        return _find_list_edges(nodes, signatures, index)
    inner = materialize(nodes.join(inner_signatures, "node", "left_semi"))
    return _find_list_edges(nodes, signatures, index).unionByName(
        _find_edges(inner, index.settings.index_for(inner.count()))
    )


def _find_list_edges(
    nodes: DataFrame, signatures: DataFrame, index: PivotIndex
) -> DataFrame:
    """Find edges as in `_find_edges`, excluding those between two inner nodes."""
    vectors = nodes.select("node", "embedding", "copies")
    lengths = _entries(signatures).groupBy(*_LIST).agg(F.count("*").alias("length"))
    long_lists = materialize(lengths.where(F.col("length") > BLOCK_NODES))
    if long_lists.isEmpty():
        return _find_cross_clique_edges(signatures, long_lists, vectors, index)

    longest = F.max(F.struct("length", *_LIST)).alias("longest")
    outer_signatures = signatures.where(F.col("clique") != _INNER)
    longest_lists = (
        join_lookup(_entries(outer_signatures), long_lists, _LIST)
        .groupBy("node")
        .agg(longest)
    )
    cliques = find_cliques(
        longest_lists.select("node", "longest.*").join(vectors, "node"),
        _LIST,
        index.settings.threshold,
    )
    clique_edges = cliques.withColumnRenamed("clique", "other")
    labelled = signatures.join(clique_edges, "node", "left").withColumn(
        "clique", F.coalesce("other", "clique")
    )
    return _find_cross_clique_edges(
        materialize(labelled.select(*signatures.columns)), long_lists, vectors, index
    ).unionByName(clique_edges)


def _find_cross_clique_edges(
    signatures: DataFrame, long_lists: DataFrame, vectors: DataFrame, index: PivotIndex
) -> DataFrame:
    """Find the edges between nodes in different cliques."""
    tiled_entries = _assign_tiles(_entries(signatures), long_lists).groupBy(*_TILE)
    candidates = tiled_entries.applyInArrow(
        lambda tile: _filter_candidate_nodes(tile, index), _PLACED
    )
    tiles = candidates.join(
        signatures.drop("dimensions").join(vectors, "node"), "node"
    ).groupBy(*_TILE)
    return materialize(
        tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, index),
            "node long, other long, links long",
        )
    )


def _describe(
    index: PivotIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique():
            subset = batch.filter(pc.equal(lengths, length))
            vectors = as_matrix(subset["embedding"])
            clique = np.where(index.is_inner(vectors), _INNER, subset["node"])
            columns = [
                subset["node"],
                pa.repeat(length, len(subset)),
                *map(as_lists, index.describe(vectors)),
                clique,
            ]
            yield pa.record_batch(
                columns, names=["node", "dimensions", "nearest", "lists", "clique"]
            )


def _entries(signatures: DataFrame) -> DataFrame:
    return signatures.withColumn("list", F.explode("lists"))


def _assign_tiles(entries: DataFrame, long_lists: DataFrame) -> DataFrame:
    """Replicate each inverted list entry to every tile (`low`, `high`) that includes its `block`."""
    layout = _plan_blocks(join_lookup(entries, long_lists, _LIST))
    with_layout = (
        join_lookup(entries, layout, _LIST, "left")
        .fillna({"open": 1, "closed": 0})
        .where("open > 0")
    )
    flagged = with_layout.withColumn("settled", F.expr("closed > 0 and clique = core"))
    block = "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) as block"
    paired = flagged.selectExpr(
        "*", block, "explode(sequence(0, open - 1 + if(settled, 0, closed))) as partner"
    )
    tile = "least(block, partner) as low", "greatest(block, partner) as high"
    return paired.selectExpr(
        *_LIST, *tile, "block", "node", "clique", "nearest", "lists"
    )


def _plan_blocks(entries: DataFrame) -> DataFrame:
    """Return each list's largest clique (`core`) and its counts of core-only (`closed`) and other (`open`) blocks."""
    clique_sizes = entries.groupBy(*_LIST, "length", "clique").agg(
        F.count("*").alias("size")
    )
    largest = clique_sizes.groupBy(*_LIST, "length").agg(
        F.max(F.struct("size", "clique")).alias("core")
    )
    core_size = f"if(2 * core.size > {BLOCK_NODES}, core.size, 0)"
    block_counts = (
        f"ceil({core_size} / {BLOCK_NODES}) as closed",
        f"ceil((length - {core_size}) / {BLOCK_NODES}) as open",
    )
    return materialize(largest.selectExpr(*_LIST, *block_counts, "core.clique as core"))


def _find_candidate_pairs(tile: pa.Table, index: PivotIndex) -> np.ndarray:
    """Return a boolean matrix of the candidate pairs assigned exclusively to this tile."""
    pairs = index.candidates(
        as_matrix(tile["nearest"]), as_matrix(tile["lists"]), tile["list"][0].as_py()
    )
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    pairs &= cliques[:, None] != cliques
    return (
        pairs
        if tile["low"][0] == tile["high"][0]
        else pairs & (blocks[:, None] != blocks)
    )


def _filter_candidate_nodes(tile: pa.Table, index: PivotIndex) -> pa.Table:
    return tile.select([*_TILE, "block", "node"]).filter(
        _find_candidate_pairs(tile, index).any(axis=1)
    )


def _verify_candidates(tile: pa.Table, index: PivotIndex) -> pa.Table:
    adjacency = _find_candidate_pairs(tile, index) & (
        pairwise_cosines(as_matrix(tile["embedding"])) >= index.settings.threshold
    )
    nodes = tile["node"].to_numpy()
    labels = np.arange(len(tile))
    rows = np.flatnonzero(adjacency.any(axis=1))
    for row in rows:
        merge_labels(labels, row, adjacency[row])
    link_counts = adjacency[rows] @ tile["copies"].to_numpy()
    return pa.table(
        {"node": nodes[rows], "other": nodes[labels[rows]], "links": link_counts}
    )
