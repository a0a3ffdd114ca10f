"""Build a prefix trie of conversation turns using van Emde Boas recursion.

A forest of height 2h is built by splitting its sequences at depth h and assigning a node id to each prefix at that
cut. This gives an upper trie above the cuts and a lower forest rooted at those ids. The two are independent, so
both become rows of the same table and are split again. Every depth is the midpoint of exactly one split, so each
node id is computed once. The totals of each lower forest are then propagated along its path in the upper trie.

A node id is a 128-bit hash of an ancestor's id and the turns in between. Texts are read once and not shuffled,
splitting within a row needs no shuffle, and totals for all heights are propagated in a shared shuffle. A long
conversation spans multiple rows.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.words import clean_text, word_count
from ebbline.operators.joins import join_lookup, union_by_name
from ebbline.operators.ranking import with_position
from ebbline.session import get_shuffle_partitions
from ebbline.storage.scratch import materialize

# Maximum number of conversation turns per row. Must be a power of two.
ROW_TURNS = 1024

_HASH_FIELDS = ("high", "low")
_ROOT = "named_struct('high', 0L, 'low', 0L)"
_TOTALS = ("n_leaves", "saved_tokens")
# Ids are serialised in runs of at most 2 ** _ID_RUN_BITS before hashing.
_ID_RUN_BITS = 14
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    `nodes` contains each node's id `node`, its `depth`, its smallest member `conv_id`, and:
    - `parent_conv_id` (null for the root), `n_convs` and `n_children`;
    - `n_leaves`, the number of leaves in its subtree, which includes the node itself;
    - `saved_tokens`, the words saved in its subtree by processing each node's turn once rather than per member.

    `endings` maps each `conv_id` to its terminal `node`.
    """

    nodes: DataFrame
    endings: DataFrame


def number_turns(conversations: DataFrame) -> DataFrame:
    """Map (`conv_id`, `turn`, `role`, `text`) rows to `conv_id`, 1-based `depth`, `length`, `symbol` and `words`.

    `length` is the conversation's turn count, and `symbol` is a hash of the role and full text. Turns are ordered by
    `turn`, nulls first, then by role and text. A null role or text is treated as empty. Duplicate rows count as
    separate turns. Rows with a null `conv_id` are dropped. Other columns are ignored.
    """
    message_cols = F.coalesce("role", F.lit("")).alias("role"), clean_text().alias(
        "text"
    )
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *message_cols
    )
    keys = ["conv_id", "turn"]
    content_cols = [
        F.expr(_hash_sql("role, text")).alias("symbol"),
        word_count().alias("words"),
    ]
    turns = materialize(rows.select(*keys, *content_cols))
    order_by = ["turn"]
    ties = (
        turns.groupBy(*keys)
        .agg(F.expr("min(symbol.low) < max(symbol.low) as tied"))
        .where("tied")
    )
    if not ties.isEmpty():
        # Include text in the sort only where it is needed to break a tie.
        tie_break = F.expr("if(tied, struct(role, text), null) as tie_break")
        turns = join_lookup(rows, materialize(ties), keys, "left").select(
            *keys, *content_cols, tie_break
        )
        order_by.append("tie_break")
    # Remaining ties are identical rows. Sorting by partition id spreads them across tasks to avoid skew.
    numbered = with_position(
        turns.withColumn("origin", F.spark_partition_id()),
        ["conv_id"],
        [*order_by, "origin"],
    )
    return numbered.selectExpr(
        "conv_id", "position as depth", "group_size as length", "symbol", "words"
    )


def build_trie(
    turns: DataFrame, empty_conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from `number_turns` output. Each `conv_id` in `empty_conversations` belongs only to the root.

    If there are no conversations, the trie has no nodes, not even a root.
    """
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(depth, symbol, words))) as turns"
    )
    start_depth = F.expr(f"(depth - 1) div {ROW_TURNS} * {ROW_TURNS} as top")
    chunks = materialize(
        turns.groupBy("conv_id", "length", start_depth).agg(sorted_turns)
    )
    height = 1 << (chunks.agg(F.max("length")).first()[0] or 0).bit_length()
    segments = chunks.selectExpr(
        "*", f"array({_ROOT}) as roots", f"if(false, {_ROOT}, null) as node"
    )

    edges = (
        _split(segments, height)
        .selectExpr("*", "top + 1 as depth", "turns[0].words as words")
        .drop("top", "turns")
    )
    root_members = [chunks.where("top = 0").select("conv_id", "length")]
    if empty_conversations is not None:
        root_members.append(empty_conversations.selectExpr("conv_id", "0L as length"))
    root_visits = union_by_name(*root_members).selectExpr(
        "*", "0L as depth", f"{_ROOT} as node", "0L as words"
    )
    visits = materialize(union_by_name(edges, root_visits))
    return PrefixTrie(
        _aggregate_subtrees(visits, height),
        visits.where("depth = length").select("conv_id", "node"),
    )


def digest_terminal_ids(endings: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per terminal `node`: the SHA-256 of the sorted, comma-separated ids that end there.

    Ids must be integers. They are sorted and serialised in parallel. SHA-256 is inherently sequential, so a single
    task then streams through each node's serialised runs, holding one batch in memory at a time.
    """
    ids_csv = F.expr(
        "array_join(cast(sort_array(collect_list(conv_id)) as array<string>), ',') as ids"
    )
    runs = endings.select("node.*", "conv_id").groupBy(
        *_HASH_FIELDS, F.shiftright("conv_id", _ID_RUN_BITS).alias("run")
    )
    sorted_runs = (
        runs.agg(ids_csv)
        .repartition(*_HASH_FIELDS)
        .sortWithinPartitions(*_HASH_FIELDS, "run")
    )
    digests = sorted_runs.mapInArrow(
        _digest_runs, "high long, low long, ends_sha256 string"
    )
    return digests.select(F.struct(*_HASH_FIELDS).alias("node"), "ends_sha256")


def _split(segments: DataFrame, height: int) -> DataFrame:
    """Recursively halve a forest of the given height until each segment is a single edge.

    A segment holds the `turns` below depth `top`. Its `roots` are the ids of its ancestor cuts, nearest last.
    If it spans the forest's full height, `node` is the id of its last node.
    """
    if height == 1:
        return segments
    if height > ROW_TURNS:
        long_convs = segments.where(F.col("length") >= ROW_TURNS)
        return _split(
            _split_rows(long_convs, height).unionByName(
                segments.where(F.col("length") < ROW_TURNS)
            ),
            ROW_TURNS,
        )
    half = height // 2
    cut_id = _hash_sql(f"element_at(roots, -1), slice(turns.symbol, 1, {half})")
    upper = f"struct(top, slice(turns, 1, {half}) as turns, roots, cut as node)"
    lower_turns = f"slice(turns, {half + 1}, {half})"
    lower = f"struct(top + {half} as top, {lower_turns} as turns, roots || array(cut) as roots, node)"
    with_cuts = segments.selectExpr(
        "*", f"if(size(turns) >= {half}, {cut_id}, null) as cut"
    )
    halves = (
        f"inline(if(size(turns) > {half}, array({upper}, {lower}), array({upper})))"
    )
    return _split(with_cuts.selectExpr("conv_id", "length", halves), half)


def _split_rows(segments: DataFrame, height: int) -> DataFrame:
    """Halve multi-row segments like `_split` until each fits in one row. Row hashes are combined before the shuffle."""
    if height == ROW_TURNS:
        return segments
    half = height // 2
    with_midpoints = segments.selectExpr(
        "*", f"top div {height} * {height} + {half} as middle"
    )
    upper = with_midpoints.where("top < middle and middle <= length")
    hashed = upper.selectExpr(
        "conv_id",
        "middle",
        f"{_hash_sql('element_at(roots, -1), top, turns.symbol')} as part",
    )
    cut_id = F.struct(
        *[F.bit_xor(f"part.{field}").alias(field) for field in _HASH_FIELDS]
    ).alias("cut")
    cuts = materialize(hashed.groupBy("conv_id", "middle").agg(cut_id))
    with_cuts = join_lookup(with_midpoints, cuts, ["conv_id", "middle"], "left")
    roots = "if(top < middle, roots, roots || array(cut))"
    node = f"if(top + {ROW_TURNS} = middle, cut, node)"
    halves = with_cuts.withColumns(
        {"roots": F.expr(roots), "node": F.expr(node)}
    ).select(*segments.columns)
    return _split_rows(materialize(halves), half)


def _aggregate_subtrees(visits: DataFrame, height: int) -> DataFrame:
    """Aggregate (conversation, node) rows into one row per node with its subtree totals."""
    member_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    node_aggs = F.expr("bigint(max(length) = depth) as n_leaves"), F.expr(
        "(count(*) - 1) * max(words) as saved_tokens"
    )
    nodes = materialize(
        visits.groupBy("node", "roots", "depth").agg(*member_aggs, *node_aggs)
    )
    sums = [F.sum(name).alias(name) for name in _TOTALS]

    # Each cut gets the totals of its lower forest. The forest below the root is the whole trie.
    descendants = nodes.selectExpr(
        "size(roots) as cuts", "posexplode(roots) as (place, node)", *_TOTALS
    )
    descendants = descendants.selectExpr(
        "node", "place + 1 = cuts as is_child", *_TOTALS
    )
    attr_aggs = [F.max(name).alias(name) for name in ("conv_id", "depth")]
    cuts = union_by_name(descendants, nodes.select("node", "conv_id", "depth")).groupBy(
        "node"
    )
    cuts = materialize(
        cuts.agg(*attr_aggs, F.count_if("is_child").alias("n_children"), *sums).where(
            "n_children > 0"
        )
    )

    propagated = (
        _propagate_cut_totals(cuts, height)
        .join(visits, ["conv_id", "depth"])
        .select("node", *_TOTALS)
    )
    # A parent's smallest `conv_id` can differ from its child's only if the parent has multiple members.
    shared_nodes = nodes.where("n_convs > 1").selectExpr(
        "node.*", "conv_id as parent_conv_id"
    )
    keyed_by_parent = nodes.withColumn(
        "parent", F.expr("element_at(roots, -1)")
    ).select("*", "parent.*")
    parent = F.expr("if(depth > 0, coalesce(parent_conv_id, conv_id), null)")
    with_parents = join_lookup(
        keyed_by_parent, shared_nodes, _HASH_FIELDS, "left"
    ).withColumn("parent_conv_id", parent)
    attr_aggs += [F.max(name).alias(name) for name in ("parent_conv_id", "n_convs")]
    child_count = F.expr("coalesce(max(n_children), 0) as n_children")
    combined = union_by_name(
        with_parents, propagated, cuts.select("node", "n_children")
    )
    return combined.groupBy("node").agg(*attr_aggs, child_count, *sums)


def _propagate_cut_totals(cuts: DataFrame, height: int) -> DataFrame:
    """Emit each cut's totals at every depth of its upper trie, along the path of its smallest member.

    Each depth is cut at the height given by its lowest set bit, so that is also the path length.
    """
    paths = cuts.selectExpr(
        "conv_id",
        "depth - greatest(depth & -depth, 1) + 1 as first",
        "depth as last",
        *_TOTALS,
    )
    if height > 2 * ROW_TURNS:
        paths = paths.withColumn(
            "first", F.expr(f"explode(sequence(first, last, {ROW_TURNS}))")
        )
        paths = paths.withColumn(
            "last", F.least("last", F.col("first") + ROW_TURNS - 1)
        )
        paths = paths.repartition(
            get_shuffle_partitions(cuts.sparkSession), "conv_id", "first"
        )
    return paths.selectExpr(
        "conv_id", "explode(sequence(first, last)) as depth", *_TOTALS
    )


def _hash_sql(values: str) -> str:
    return f"named_struct('high', xxhash64(1, {values}), 'low', xxhash64(2, {values}))"


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        runs = (
            run
            for batch in batches
            for run in zip(*batch.select([*_HASH_FIELDS, "ids"]).to_pydict().values())
        )
        for node, node_runs in groupby(runs, key=lambda run: run[:2]):
            digest = hashlib.sha256()
            for i, (*_, ids) in enumerate(node_runs):
                digest.update(b"," * bool(i) + ids.encode())
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=[*_HASH_FIELDS, "ends_sha256"]
        )
