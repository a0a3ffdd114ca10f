import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbline.llm import queries, queries_sql, vector_codes
from ebbline.llm.orchard import OrchardIndex
from ebbline.llm.vector_codes import Codebooks, QuantizationSettings
from ebbline.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, with_colliding_columns
from tests.support import INF, NAN, rows


def table(spark, vectors):
    return create_local_df(spark, vectors, "vec_id long, embedding array<double>")


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 20),
    st.integers(1, 4),
    st.sampled_from([1, 2, 50]),
)
def test_search_returns_nearest_centroid_with_lowest_index(
    seed, num_centroids, dim, max_abs
):
    rng = np.random.default_rng(seed)
    centroids, points = (
        rng.integers(-max_abs, max_abs + 1, (count, dim))
        for count in (num_centroids, 60)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = OrchardIndex(centroids).nearest(points)
    assert (result.entry == distances.argmin(axis=1)).all() and (
        result.distance == distances.min(axis=1)
    ).all()


def test_centroid_exactly_at_pruning_bound_can_win_tie():
    assert OrchardIndex(np.array([[2], [0]])).nearest(
        np.array([[1]])
    ).entry.tolist() == [0]


def test_search_computes_few_distances_for_large_codebook():
    rng = np.random.default_rng(0)
    result = OrchardIndex(rng.integers(4096, size=(256, 2))).nearest(
        rng.integers(4096, size=(2000, 2))
    )
    assert result.measured.mean() < 32


def test_codes_match_brute_force_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "_RUN_COMPONENTS", 100)
    vectors = (np.random.default_rng(1).integers(-3, 4, (150, 16)) / 5000).tolist()
    expected_codebooks, codes = brute_force.product_quantize(vectors)
    repartitioned_df = table(spark, enumerate(vectors)).repartition(7)
    codebooks = Codebooks.fit(repartitioned_df)
    assert codebooks.entries.tolist() == expected_codebooks
    assert rows(codebooks.encode(repartitioned_df)) == [
        (vec_id, *code) for vec_id, code in enumerate(codes)
    ]


def test_persisted_codebooks_decode_within_quantization_error(spark, workspace):
    vectors = np.random.default_rng(2).normal(size=(200, 8))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    codebooks = Codebooks.fit(
        vectors_df, QuantizationSettings(parts=2, entries=200, rounds=1)
    )
    reloaded = Codebooks.from_frame(
        workspace.store("codebooks", lambda: codebooks.to_frame(spark))
    )
    decoded = rows(
        reloaded.encode(vectors_df).select(
            "vec_id", "error", reloaded.decode(F.col("code"))
        )
    )
    assert {error for _, error, _ in decoded} == {0}
    np.testing.assert_allclose(
        [vector for *_, vector in decoded], vectors, atol=0.5 / 4096
    )


def test_edge_case_vectors(spark):
    invalid_rows = [
        (-n, vector)
        for n, vector in enumerate(
            [None, [1.0, None], [None], [NAN, 1.0], [INF], [0.0, -INF]], 1
        )
    ]
    valid_rows = [
        (1, []),
        (2, [0.5, -0.5, 1.0]),
        (2, [0.5, -0.5, 1.0]),
        (2, [0.7]),
        (None, [-1e-9, 3.0, 2.0]),
    ]
    vectors_df = with_colliding_columns(
        table(spark, invalid_rows + valid_rows[::-1])
    ).selectExpr("*", "1 as code", "2 as error")
    expected_codebooks, codes = brute_force.product_quantize(
        [(vector + [0.0] * 4)[:4] for _, vector in valid_rows], parts=2
    )
    codebooks = Codebooks.fit(vectors_df, QuantizationSettings(parts=2))
    assert codebooks.entries.tolist() == expected_codebooks
    assert rows(codebooks.encode(vectors_df)) == sort_rows(
        (vec_id, *code) for (vec_id, _), code in zip(valid_rows, codes)
    )


def test_huge_components_do_not_overflow(spark):
    vectors_df = table(spark, [(1, [1e300] * 8), (2, [-1e300] * 8)])
    codebooks = Codebooks.fit(vectors_df, QuantizationSettings(entries=1, rounds=0))
    (_, min_error), (_, max_error) = rows(
        codebooks.encode(vectors_df), "vec_id", "error"
    )
    assert min_error == 0 and 2**62 < max_error < 2**63


@pytest.mark.parametrize(
    "vectors",
    [[], [(1, None)], [(1, []), (2, [])]],
    ids=["rows", "vectors", "components"],
)
def test_empty_input(spark, vectors):
    vectors_df = table(spark, vectors)
    expected = [
        (vec_id, bytes(8), 0) for vec_id, vector in vectors if vector is not None
    ]
    assert rows(Codebooks.fit(vectors_df).encode(vectors_df)) == expected


def test_query_matches_brute_force_and_reference_sql(
    spark, small_tables, tmp_path, as_on_a_cluster
):
    embeddings = pq.read_table(f"{small_tables}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_pylist()
    labels = [label or None for label in embeddings["label"].to_pylist()]
    relabelled = embeddings.drop_columns("label").append_column(
        "label", pa.array(labels)
    )
    pq.write_table(relabelled, tmp_path / "embeddings.parquet")
    codebooks, codes = brute_force.product_quantize(embeddings["embedding"].to_pylist())
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, (_, error) in zip(labels, codes):
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, (code, error) in zip(ids, labels, codes)
    ]
    assert rows(queries.vector_codes(spark, str(tmp_path))) == expected
    with duckdb.connect() as connection:
        connection.register("embeddings", relabelled)
        assert sorted(connection.sql(queries_sql.VECTOR_CODES).fetchall()) == expected
