"""Cluster near-duplicate documents using tensored MinHash LSH and exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Nodes are bucketed by LSH key. Each bucket picks its most central node, and buckets with the same center are merged
   into a candidate group (`star`). Every candidate pair ends up in a common group without enumerating pairs.
3. A group's full shingle sets are sent to one task, which verifies edges and returns only a spanning forest.
4. Groups too large for one task are rebucketed by their nodes' rarest shingles (prefix filtering), which prunes
   documents that only share a passage. Groups that are still too large are split into blocks. Nodes linked to the center
   within their block (`settled`) skip comparison with each other; the rest are compared with every block. Recall is unaffected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import to_exact_fraction
from ebbline.llm.components import assign_component_ids
from ebbline.llm.minhash import MinHash, set_digests
from ebbline.llm.ragged import Ragged, as_lists, as_matrix
from ebbline.llm.selection import (
    KEY,
    left_join_details,
    row_hash,
    prefilter_by_keys,
    anti_join_documents,
)
from ebbline.llm.words import map_texts
from ebbline.storage.scratch import keeps_only_result, materialize

# Approximate maximum number of shingles and nodes per block. A task holds one or two blocks.
BLOCK_SHINGLES = 1 << 20
BLOCK_NODES = 1 << 10


@keeps_only_result
def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `n_shingles`, `component_id`, `kept` and `row_hash`.

    Text shorter than the shingle size forms a single shingle. Null text and text without words have no shingles and
    are never linked. `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true
    when that is the row's own ID. Duplicate rows get the same result. Rows with a null ID still connect other rows,
    and are kept only if no row in their component has an ID.
    """

    def compute_signatures(texts: pa.Array) -> list:
        shingle_sets = minhash.shingle_sets(texts)
        return [
            shingle_sets.sizes,
            set_digests(shingle_sets),
            as_lists(minhash.half_keys(shingle_sets)),
        ]

    keyed_docs = docs.select("doc_id", "text", row_hash())
    signatures = materialize(
        map_texts(
            keyed_docs,
            KEY,
            compute_signatures,
            "n_shingles long, digest binary, half_keys array<long>",
        )
    )
    non_empty = signatures.where("n_shingles > 0")
    representative = F.min(F.struct("row_hash", "n_shingles", "half_keys")).alias(
        "first"
    )
    distinct_sets = non_empty.groupBy("digest").agg(
        representative, F.min("doc_id").alias("first_id")
    )
    nodes = materialize(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "first.*",
        )
    )

    components = assign_component_ids(
        nodes.select("node", "first_id", "digest"),
        _find_verified_edges(keyed_docs, nodes, minhash),
    )
    clustered = non_empty.join(components.select("digest", "component_id"), "digest")
    clustered = clustered.unionByName(
        signatures.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id as kept",
        "row_hash",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicated on ID and text."""
    dedup_results = find_near_duplicates(docs, minhash).groupBy(*KEY, "kept").count()
    duplicate_keys = materialize(dedup_results.where("not kept or count > 1"))
    unique_docs = anti_join_documents(docs, duplicate_keys)
    kept_duplicate_keys = duplicate_keys.where("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    duplicate_groups = (
        left_join_details(docs, kept_duplicate_keys)
        .where("kept")
        .groupBy("document.doc_id", "document.text")
    )
    return unique_docs.union(
        duplicate_groups.agg(
            F.min_by("document", F.to_json("document")).alias("first")
        ).select("first.*")
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges (`node`, `other`) that yield the same connected components as the full edge set."""
    members = _build_candidate_groups(_build_lsh_buckets(nodes, minhash))
    shingle_sets = _load_shingle_sets(docs, nodes, members, minhash)
    oversized_members = members.where("blocks > 1")
    if not oversized_members.isEmpty():
        regrouped = _build_candidate_groups(
            _build_prefix_filter_buckets(oversized_members, shingle_sets, minhash)
        )
        members = members.where("blocks = 1").unionByName(regrouped)

    # Replicate each group's center node to all of its blocks.
    block = F.expr(
        "explode(if(node = star, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks))))"
    )
    tile_assignments = members.select(
        "star",
        "node",
        block.alias("tile"),
        (F.col("node") == F.col("star")).alias("settled"),
    )
    links = _verify_candidates(tile_assignments, shingle_sets, minhash)
    multi_block_members = members.where("blocks > 1")
    if not multi_block_members.isEmpty():
        links = links.unionByName(
            _verify_candidates(
                _build_block_pair_tiles(multi_block_members, links),
                shingle_sets,
                minhash,
            )
        )
    return links


def _build_lsh_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's LSH bucket keys. Half keys unique to one node are skipped because they cannot collide."""
    half_keys = nodes.select(
        "node", "n_shingles", F.posexplode("half_keys").alias("position", "half")
    )
    shared_keys = materialize(
        half_keys.groupBy("half")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    is_left = F.col("position") < minhash.halves
    keys_by_side = (
        half_keys.join(shared_keys, "half")
        .groupBy("node", "n_shingles")
        .agg(
            F.sum("holders").alias("centrality"),
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
    )
    bucket_key = F.expr(
        "explode(flatten(transform(lefts, l -> transform(rights, r -> xxhash64(l, r)))))"
    )
    candidate_nodes = materialize(
        keys_by_side.where("size(lefts) > 0 and size(rights) > 0")
    )
    return candidate_nodes.select(
        "node", "n_shingles", "centrality", bucket_key.alias("bucket")
    )


def _build_prefix_filter_buckets(
    crowded: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Rebucket nodes without losing edges: linked sets share one of their n - ceil(t * n) + 1 rarest shingles."""
    numerator, denominator = to_exact_fraction(minhash.threshold).as_integer_ratio()
    node_cols = ["node", "n_shingles", "centrality"]
    member_sets = shingle_sets.join(crowded.select(*node_cols).distinct(), "node")
    node_shingles = member_sets.select(
        *node_cols, F.explode("shingles").alias("bucket")
    )
    shared_shingles = materialize(
        node_shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "bucket")))["bucket"]
    sorted_shingles = (
        node_shingles.join(shared_shingles, "bucket")
        .groupBy(*node_cols)
        .agg(by_frequency.alias("shared"))
    )
    # Shingles unique to a node sort first and need no bucket.
    min_overlap = f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    prefix = F.expr(
        f"slice(shared, 1, int(greatest(size(shared) - {min_overlap} + 1, 0)))"
    )
    return materialize(
        sorted_shingles.select(*node_cols, F.explode(prefix).alias("bucket"))
    )


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Return one row per `node` and candidate group (`star`), with the number of `blocks` the group needs."""
    # Pick the most central node, breaking ties by lowest ID. Packing both into one decimal allows a hash aggregate.
    rank = F.expr(f"cast(-centrality as decimal(15)) * {10**19} + node")
    bucket_stats = buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(rank).alias("rank")
    )
    centers = materialize(
        bucket_stats.where("size > 1").selectExpr(
            "bucket", f"bigint(pmod(rank, {10**19})) as star"
        )
    )
    members = materialize(buckets.join(centers, "bucket").drop("bucket").distinct())
    block_counts = materialize(
        members.groupBy("star").agg(_blocks(F.lit(True)).alias("blocks"))
    )
    return materialize(members.join(block_counts, "star"))


def _blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the nodes matching `condition`."""
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_NODES))
    return F.ceil(
        F.sum(
            F.when(condition, F.least(weight, F.lit(BLOCK_SHINGLES // 2))).otherwise(0)
        )
        / BLOCK_SHINGLES
    )


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `shingles` and `half_keys` for nodes in a candidate group, rereading their text without shuffling it."""

    def compute_shingles(texts: pa.Array) -> list:
        shingle_sets = minhash.shingle_sets(texts)
        return [set_digests(shingle_sets), shingle_sets.to_arrow()]

    candidate_nodes = materialize(
        nodes.join(members.select("node").distinct(), "node", "left_semi")
    )
    candidate_docs, _ = prefilter_by_keys(docs, candidate_nodes, "row_hash")
    shingle_sets = map_texts(
        candidate_docs, [], compute_shingles, "digest binary, shingles array<long>"
    ).dropDuplicates(["digest"])
    return materialize(
        shingle_sets.join(candidate_nodes, "digest").select(
            "node", "shingles", "half_keys"
        )
    )


def _build_block_pair_tiles(members: DataFrame, links: DataFrame) -> DataFrame:
    """Build tiles that pair each block of nodes not yet linked to their center with every block in the same group."""
    linked_to_center = (
        links.where("other = star")
        .select("star", "node", F.lit(True).alias("linked"))
        .distinct()
    )
    flagged_members = members.join(linked_to_center, ["star", "node"], "left")
    flagged_members = materialize(
        flagged_members.withColumn(
            "settled", F.expr("linked is not null or node = star")
        )
    )
    count_exprs = _blocks(~F.col("settled")).alias("open"), _blocks(
        F.col("settled")
    ).alias("closed")
    block_counts = materialize(
        flagged_members.groupBy("star").agg(*count_exprs).where("open > 0")
    )
    block_expr = "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) as block"
    partner_expr = "explode(sequence(0, open - 1 + if(settled, 0, closed))) as partner"
    block_pairs = flagged_members.join(block_counts, "star").selectExpr(
        "*", block_expr, partner_expr
    )
    tile_expr = (
        "least(block, partner) * (open + closed) + greatest(block, partner) as tile"
    )
    return block_pairs.selectExpr("star", "node", tile_expr, "settled")


def _verify_candidates(
    tile_assignments: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    tiles = tile_assignments.join(shingle_sets, "node").groupBy("star", "tile")
    return materialize(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, minhash),
            "star long, node long, other long",
        )
    )


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Link each node to the first node of its component. `settled` nodes sort first and start as one component."""
    tile = tile.sort_by([("settled", "descending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    row_indices = np.arange(len(tile))
    labels = np.where(tile["settled"].to_numpy(), 0, row_indices)
    minhash.link(
        Ragged.from_arrow(tile["shingles"]), as_matrix(tile["half_keys"]), labels
    )
    has_new_edge = (labels != row_indices) & ~tile["settled"].to_numpy()
    return pa.table(
        {
            "star": tile["star"].to_numpy()[has_new_edge],
            "node": nodes[has_new_edge],
            "other": nodes[labels[has_new_edge]],
        }
    )
