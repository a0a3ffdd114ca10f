"""All conversations in these tests are synthetic."""

import random

import pytest

from ebbline.llm import prefix_trie
from ebbline.llm.prefix_trie import build_trie, number_turns
from ebbline.llm.queries import trie_report
from ebbline.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import prose, with_colliding_columns
from tests.support import configured, rows


def make_conversations_df(spark, turns):
    return create_local_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )


def collect_trie_report(turns_df, empty_conversations_df=None):
    return rows(trie_report(build_trie(number_turns(turns_df), empty_conversations_df)))


def generate_branching_conversations(count, max_turns, seed):
    """Generate turn rows for conversations that share a prefix with an earlier one, then end or diverge."""
    rng = random.Random(seed)
    conversations = [["so it goes"] * max_turns]
    while len(conversations) < count:
        prefix = rng.choice(conversations)[: rng.randrange(max_turns + 1)]
        conversations.append(
            (
                prefix
                + rng.choices(["yes", "no thanks", ""], k=rng.choice([0, 0, 1, 3, 12]))
            )[:max_turns]
        )
    ids = rng.sample(range(-1000, 1000), count)
    return [
        (conv_id, turn, "ab"[turn % 2], text)
        for conv_id, texts in zip(ids, conversations)
        for turn, text in enumerate(texts)
    ]


def test_small_trie_matches_hand_computed_result(spark):
    conversations = {
        1: ["be brief", "hi"],
        2: ["be brief", "hello there", "bye"],
        3: ["be brief", "hello there"],
        4: ["hi"],
    }
    turns = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_trie(number_turns(make_conversations_df(spark, turns)))
    assert rows(trie.nodes.drop("node")) == [
        (1, 0, None, 4, 2, 3, 6),
        (1, 1, 1, 3, 2, 2, 6),
        (1, 2, 1, 1, 0, 1, 0),
        (2, 2, 1, 2, 1, 1, 2),
        (2, 3, 2, 1, 0, 1, 0),
        (4, 1, 1, 1, 0, 1, 0),
    ]
    terminal_nodes_df = trie.endings.withColumnRenamed("conv_id", "ended").join(
        trie.nodes, "node"
    )
    assert rows(terminal_nodes_df, "ended", "conv_id", "depth") == [
        (1, 1, 2),
        (2, 2, 3),
        (3, 2, 2),
        (4, 4, 1),
    ]


@pytest.mark.parametrize("longest", [1, 8, 37])
def test_branching_conversations_match_brute_force(spark, longest):
    turns = generate_branching_conversations(150, longest, seed=longest)
    assert collect_trie_report(
        make_conversations_df(spark, turns)
    ) == brute_force.trie_nodes(brute_force.ordered_turns(turns))


@pytest.mark.parametrize(("row_turns", "longest"), [(4, 32), (8, 19)])
def test_conversations_spanning_multiple_rows(
    spark, monkeypatch, as_on_a_cluster, row_turns, longest
):
    monkeypatch.setattr(prefix_trie, "ROW_TURNS", row_turns)
    turns = generate_branching_conversations(150, longest, seed=1)
    assert collect_trie_report(
        make_conversations_df(spark, turns)
    ) == brute_force.trie_nodes(brute_force.ordered_turns(turns))


def test_long_conversations_diverging_near_the_end(spark):
    text_expr = "if(id = 19000, 'other', 'the same words') as text"
    turns_df = spark.range(20_000).selectExpr(
        "id % 2 as conv_id", "id div 2 as turn", "'user' as role", text_expr
    )
    nodes_df = build_trie(number_turns(turns_df)).nodes
    prefix_nodes = [
        (0, depth, 2, 2, 3 * (9501 - max(depth, 1))) for depth in range(9501)
    ]
    branch_nodes = [
        (conv_id, depth, 1, 1, 0) for conv_id in (0, 1) for depth in range(9501, 10_001)
    ]
    assert (
        rows(nodes_df, "conv_id", "depth", "n_convs", "n_leaves", "saved_tokens")
        == prefix_nodes + branch_nodes
    )


def test_duplicate_rows_across_partitions_become_consecutive_turns(
    spark, as_on_a_cluster
):
    turns_df = spark.range(0, 900, 1, 6).selectExpr(
        "7L as conv_id", "0L as turn", "'user' as role", "'again' as text"
    )
    assert collect_trie_report(turns_df) == brute_force.trie_nodes(
        {7: [("user", "again")] * 900}
    )


def test_duplicate_conversations_share_terminal_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_ID_RUN_BITS", 4)
    turns = [
        (conv_id, 0, "user", "hello" if conv_id % 3 else f"hello {conv_id % 7}")
        for conv_id in range(-300, 1200)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert collect_trie_report(
            make_conversations_df(spark, turns)
        ) == brute_force.trie_nodes(brute_force.ordered_turns(turns))


def test_edge_case_rows(spark):
    turns = [
        *[(1, None, None, None), (1, 0, "", ""), (2, 5, "", None), (2, 9, None, "")],
        *[(3, 0, "a", "bc"), (4, 0, "ab", "c"), (5, 0, "a", "bc"), (5, 0, "a", "bc")],
        *[(6, None, "a", text) for text in ("x", "bc", "é", "z")],
        *[
            (7, 1, "a", "bc"),
            (7, 2, "a", "x"),
            (7, 3, "a", "z"),
            (None, 0, "a", "nobody"),
        ],
        *[
            (conv_id, 0, "a", prose(0, 100_000) + suffix)
            for conv_id, suffix in ((8, ""), (-(2**63), ""), (2**63 - 1, "!"))
        ],
    ]
    turns_df = with_colliding_columns(make_conversations_df(spark, turns)).selectExpr(
        "*", "1 as depth", "2 as symbol", "3 as tied"
    )
    expected = brute_force.trie_nodes(
        brute_force.ordered_turns(turns) | {20: [], -5: []}
    )
    assert (
        collect_trie_report(
            turns_df, create_local_df(spark, [(20,), (-5,)], "conv_id long")
        )
        == expected
    )


def test_empty_input(spark):
    assert collect_trie_report(make_conversations_df(spark, [])) == []
