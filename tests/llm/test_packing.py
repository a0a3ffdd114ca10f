import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ebbline.llm import queries
from ebbline.llm.genetic import Island
from ebbline.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from ebbline.llm.tokenizer import Tokenizer
from ebbline.session import create_local_df
from tests.llm.brute_force import validate_and_count_sequences
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, sort_rows, read_texts
from tests.llm.test_token_counts import WORDS, library
from tests.support import rows

PLACEMENT_COLUMNS = ("sequence_id", "offset", "length")


def generate_triplet_sizes(num_bins: int) -> np.ndarray:
    """Generate sizes that exactly fill `num_bins` bins of 1,000, three per bin: a known hard case for best fit."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, small, 1000 - large - small])


def expected_pieces(texts, capacity):
    for doc_id, text, *_ in texts:
        ids = np.array([*library(WORDS)(text or ""), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, min(len(ids) - start, capacity), ids[
                start : start + capacity
            ].tobytes()


def test_crossover_inherits_whole_bins_and_unassigns_displaced_items():
    island = Island(generate_triplet_sizes(40), 1000, np.random.default_rng(1))
    _, donor, receiver = island.founders(3)
    child = island.cross(donor, receiver)

    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {-1}
        }

    assert (
        get_bins(child) <= get_bins(donor) | get_bins(receiver)
        and get_bins(child) - get_bins(receiver)
        and (child == -1).any()
    )


def test_genetic_packing_beats_best_fit_and_is_deterministic(spark):
    sizes = generate_triplet_sizes(60)
    best_fit_bins = (
        Island(sizes, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    chunks_df = create_local_df(spark, [(size,) for size in sizes], "length long")
    placements = rows(pack_chunks(chunks_df, 1000), *PLACEMENT_COLUMNS)
    assert sorted(length for *_, length in placements) == sorted(sizes)
    assert 60 <= validate_and_count_sequences(placements, 1000) <= best_fit_bins - 3
    assert rows(pack_chunks(chunks_df, 1000), *PLACEMENT_COLUMNS) == placements


def test_duplicate_rows_are_distributed_across_shards_and_all_packed(
    spark, as_on_a_cluster
):
    chunks_df = spark.range(900).selectExpr(
        "25 as length", "'mine' as item", "'mine' as row", "-1 as offset"
    )
    packed_df = pack_chunks(chunks_df, 100, EvolutionSettings(shard_pieces=100))
    assert rows(packed_df, "item", "row") == [("mine", "mine")] * 900
    assert (
        225
        < validate_and_count_sequences(rows(packed_df, *PLACEMENT_COLUMNS), 100)
        < 225 + 9
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    packed_df = pack_chunks(
        chunk_documents(odd_docs, Tokenizer.load(WORDS), 200, 1), 200
    )
    expected = sort_rows(expected_pieces(EDGE_CASE_ROWS, 200))
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == validate_and_count_sequences(
        rows(packed_df, *PLACEMENT_COLUMNS), 200
    )
    unpacked = Counter(
        (doc_id, bytes(ids[4 * start : 4 * end]))
        for _, doc_ids, offsets, ids in sequences
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], len(ids) // 4], strict=True
        )
    )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_only_documents_over_capacity_are_split(spark):
    docs_df = make_documents_df(
        spark, [(num_words, "a " * num_words) for num_words in (3, 4, 7)]
    )
    chunks_df = chunk_documents(docs_df, Tokenizer.load(WORDS), 4, 1)
    assert rows(chunks_df, "doc_id", "start", "length") == [
        (3, 0, 4),
        (4, 0, 4),
        (4, 4, 1),
        (7, 0, 4),
        (7, 4, 4),
    ]


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_chunks(create_local_df(spark, [(length,)], "length long"), 10)


def test_empty_input(no_docs):
    assert pack_chunks(
        chunk_documents(no_docs, Tokenizer.load(WORDS), 8, 1), 8
    ).isEmpty()


def test_query_uses_minimum_number_of_sequences(spark, small_tables):
    packed_df = queries.packed_chunks(spark, small_tables)
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_pieces(read_texts(small_tables).items(), 4096)
    ]
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert validate_and_count_sequences(
        rows(packed_df, *PLACEMENT_COLUMNS), 4096
    ) == math.ceil(sum(chunk[3] for chunk in expected) / 4096)


def test_supports_string_doc_ids(spark):
    docs_df = create_local_df(
        spark, [("page-1", "one"), ("page-2", None)], "doc_id string, text string"
    )
    packed_df = pack_chunks(chunk_documents(docs_df, Tokenizer.load(WORDS), 16, 1), 16)
    assert rows(assemble_sequences(packed_df), "doc_ids", "offsets") == [
        (["page-1", "page-2"], [0, 2])
    ]
