import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbline.llm import queries
from ebbline.llm.tiered_packing import (
    TierSettings,
    balance_steps,
    pack_in_tiers,
    explode_chunks,
)
from ebbline.llm.tiers import pack_windows
from ebbline.llm.tokenizer import Tokenizer
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, prose, read_texts
from tests.llm.test_token_counts import WORDS, library
from tests.support import configured, executed_plans, rows


def encode_with_eos(text):
    return [*library(WORDS)(text or ""), 1]


def pack_documents(docs_df, tiers=TierSettings()):
    return pack_in_tiers(docs_df, Tokenizer.load(WORDS), 1, tiers)


def assert_every_id_is_placed_once(sequences_df, texts):
    chunks = explode_chunks(sequences_df).collect()
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    encoded_docs = [(doc_id, encode_with_eos(text)) for doc_id, text, *_ in texts]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    num_sequences = brute_force.validate_and_count_sequences(
        ((chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks), 2048
    )
    assert (
        num_sequences == sequences_df.count()
        and sequences_df.where("n_tokens != window").count() <= 1
    )


def get_window_layouts(lengths, sizes):
    return [
        (window.size, [chunk.length for chunk in window.pieces])
        for window in pack_windows(lengths, sizes)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sampled_from([(64,), (4, 16, 64), (1, 2, 32, 64)]),
)
def test_layout_covers_each_token_once_and_pads_only_last_window(lengths, sizes):
    windows = list(pack_windows(lengths, sizes))
    chunks = [chunk for window in windows for chunk in window.pieces]
    covered = [
        (row, start + position)
        for row, start, length in chunks
        for position in range(length)
    ]
    assert sorted(covered) == [
        (row, position)
        for row, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(
        window.size == window.gap + sum(chunk.length for chunk in window.pieces)
        for window in windows
    )
    assert all(chunk.length > 0 for chunk in chunks)
    assert not any(window.gap for window in windows[:-1]) and {
        window.size for window in windows
    } <= set(sizes)


def test_chunks_use_matching_tier_unless_larger_window_has_capacity():
    actual = get_window_layouts([40, 24, 50, 14, 9, 7, 3, 1], (4, 16, 64))
    assert actual == [(64, [40, 24]), (64, [50, 14]), (16, [9, 7]), (4, [3, 1])]


def test_prefers_filling_gap_with_two_whole_chunks_over_splitting():
    assert get_window_layouts([50, 13, 8, 6], (16, 64)) == [
        (64, [50, 8, 6]),
        (16, [13]),
    ]
    assert get_window_layouts([50, 16], (16, 64)) == [(64, [50, 14]), (16, [2])]
    assert get_window_layouts([48] * 4, (16, 64)) == [(64, [48, 16])] * 3


def test_repacks_partial_windows_from_tasks_and_pools(spark, as_on_a_cluster):
    texts = [(n, prose(n, 1 + n * n % 70)) for n in range(400)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        sequences_df = pack_documents(
            make_documents_df(spark, texts).repartition(12),
            TierSettings((16, 64, 128), pool_tokens=256),
        )
    assert_every_id_is_placed_once(sequences_df, texts)


def test_packing_is_deterministic_for_same_partitioning(spark):
    docs_df = make_documents_df(spark, [(n, prose(n, 5 * n)) for n in range(100)])
    assert rows(explode_chunks(pack_documents(docs_df))) == rows(
        explode_chunks(pack_documents(docs_df))
    )


def test_only_partial_windows_are_shuffled(spark):
    with executed_plans(spark) as plans:
        pack_documents(make_documents_df(spark, [(n, prose(n)) for n in range(200)]))
    assert "Exchange" not in plans[0] and "MapInArrow" in plans[0]


def test_steps_have_uniform_window_size_and_balanced_device_load(spark, at_both_scales):
    rng = np.random.default_rng(0)
    tiers = TierSettings()
    window_sizes = rng.choice(tiers.windows, 5000)
    costs = rng.integers(window_sizes**2 // 8, window_sizes**2)
    sequences_df = spark.createDataFrame(
        pa.table(
            {"sequence_id": np.arange(5000), "window": window_sizes, "cost": costs}
        )
    )
    assignments = (
        balance_steps(sequences_df).join(sequences_df, "sequence_id").toPandas()
    )
    steps = assignments.groupby("step").window.agg(["min", "max", "sum"])
    assert (
        len(assignments) == 5000
        and list(steps.index) == list(range(len(steps)))
        and steps["min"].equals(steps["max"])
    )
    full_steps = steps.index[steps["sum"] == tiers.devices * 2048]
    device_loads = (
        assignments[assignments.step.isin(full_steps)]
        .groupby(["step", "device"])[["window", "cost"]]
        .sum()
    )
    assert len(full_steps) >= len(steps) - 3 and set(device_loads.window) == {2048}
    assert (
        device_loads.cost.groupby("step").max().sum()
        < 1.01 * device_loads.cost.groupby("step").mean().sum()
    )
    assert all(
        set(quarter) == set(tiers.windows)
        for quarter in np.array_split(steps["min"].to_numpy(), 4)
    )


def test_edge_case_rows(odd_docs):
    assert_every_id_is_placed_once(pack_documents(odd_docs), EDGE_CASE_ROWS)


def test_supports_string_doc_ids(spark):
    docs_df = make_documents_df(spark, [(1, "one"), (2, None)]).withColumn(
        "doc_id", F.concat(F.lit("page-"), "doc_id")
    )
    assert_every_id_is_placed_once(
        pack_documents(docs_df), [("page-1", "one"), ("page-2", None)]
    )


def test_empty_input(no_docs):
    sequences_df = pack_documents(no_docs)
    assert (
        explode_chunks(sequences_df).isEmpty() and balance_steps(sequences_df).isEmpty()
    )


@pytest.mark.parametrize(
    "changes",
    [{"windows": ()}, {"windows": (8, 4)}, {"windows": (3, 8)}, {"pool_tokens": 100}],
)
def test_rejects_invalid_tier_settings(changes):
    with pytest.raises(ValueError):
        TierSettings(**changes)


def test_query_pads_at_most_one_sequence_and_splits_few_documents(spark, medium_tables):
    expected = {
        doc_id: np.array(encode_with_eos(text), "<u4")
        for doc_id, text in read_texts(medium_tables).items()
    }
    doc_offsets = Counter()
    sequence_lengths = defaultdict(int)
    chunk_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, *_ in rows(
        queries.tiered_chunks(spark, medium_tables)
    ):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(expected[doc_id][start : start + length])
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
        chunk_counts[doc_id] += doc_tokens <= 2048
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(
        size not in TierSettings().windows for size in sequence_lengths.values()
    ) <= 1 and {512, 2048} <= set(sequence_lengths.values())
    assert sum(count > 1 for count in chunk_counts.values()) < 0.1 * len(expected)
