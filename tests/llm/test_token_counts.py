import json
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbline.llm import queries, tokenizer
from ebbline.llm.token_counts import TokenCountCache, count_tokens
from ebbline.llm.tokenizer import Encoder, Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    prose,
    read_texts,
)
from tests.support import rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\u00a0\u2003\u3000\u0301\u0338€éÉİΣ日\U0001f600'.,<|>=1aZs",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@cache
def library(name: str):
    definition = Tokenizer.load(name).definition
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_proto=definition).encode
    model = tokenizers.Tokenizer.from_buffer(definition)
    return lambda text: model.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Tokenizer.load(name))


def expected_counts(name, texts):
    return sort_rows(
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text, *_ in texts
    )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    ids = encoder(name).encode(pa.array(["skipped ", *texts])[1:])
    assert ids.to_arrow().to_pylist() == list(map(library(name), texts))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_whitespace_is_not_split_at_end_of_text_or_before_special_token(name):
    texts = [
        "".join(parts)
        for parts in product(
            ["", "a", ".", " ", "\n", "\n\n", "<", "<|endoftext|>"], repeat=4
        )
    ]
    assert encoder(name).encode(pa.array(texts)).to_arrow().to_pylist() == list(
        map(library(name), texts)
    )


@pytest.mark.parametrize("order", [1, -1], ids=["forwards", "backwards"])
def test_token_count_is_independent_of_next_row(spark, tmp_path, order):
    texts = list(
        enumerate(
            [
                "End.\n\n",
                "End.\n\n<|endoftext|>Next",
                *(prose(n, 9) + "\n\n" for n in range(20)),
                " x",
            ]
        )
    )
    make_documents_df(spark, texts[::order]).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(
        queries.token_counts(spark, str(tmp_path)).drop("over_limit")
    ) == expected_counts(BYTES, texts)


def test_encoder_version_change_invalidates_cache(monkeypatch):
    current_digest = Tokenizer.load(BYTES).digest
    monkeypatch.setattr(tokenizer, "ENCODER_VERSION", tokenizer.ENCODER_VERSION - 1)
    assert Tokenizer.load(BYTES).digest != current_digest


def test_full_memo_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 100)
    for text in map(prose, range(3)):
        assert encoder(BYTES).encode(pa.array([text]))[0].tolist() == library(BYTES)(
            text
        )


def test_other_tokenizers_encode_whole_texts_without_truncation():
    config = json.loads(Tokenizer.load(BYTES).definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    ids = Encoder(Tokenizer("tokenizers", json.dumps(config).encode())).encode(
        pa.array(["one,two\nthree"])
    )
    assert ids[0].tolist() == library(BYTES)(" one,two\nthree")


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_edge_case_rows(spark, odd_docs, tmp_path, name):
    count_cache = TokenCountCache(spark, str(tmp_path), Tokenizer.load(name))
    assert rows(count_tokens(odd_docs, count_cache)) == expected_counts(
        name, EDGE_CASE_ROWS
    )
    assert count_cache.read().count() == len(
        {text or "" for _, text, *_ in EDGE_CASE_ROWS}
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, as_on_a_cluster
):
    count_cache = TokenCountCache(spark, str(tmp_path), Tokenizer.load(BYTES))
    cached_docs = [(n, prose(n)) for n in range(6)]
    new_docs = [(6, "a b"), (7, "a b"), (8, "a  b")]
    # Seed the cache with deliberately wrong counts to verify that cache hits are not re-encoded.
    count_cache.append(
        make_documents_df(spark, cached_docs).select(
            count_cache.content_digest(), F.lit(-1).cast("long").alias("n_tokens")
        )
    )
    for _ in range(2):
        counts = rows(
            count_tokens(make_documents_df(spark, cached_docs + new_docs), count_cache)
        )
        assert [count for *_, count in counts[:6]] == [-1] * 6 and counts[
            6:
        ] == expected_counts(BYTES, new_docs)
        assert count_cache.read().count() == 8

    word_bpe_cache = TokenCountCache(spark, str(tmp_path), Tokenizer.load(WORDS))
    assert rows(
        count_tokens(make_documents_df(spark, cached_docs + new_docs), word_bpe_cache)
    ) == expected_counts(WORDS, cached_docs + new_docs)
    assert word_bpe_cache.read().count() == 7


def test_empty_input(spark, no_docs, tmp_path):
    assert count_tokens(
        no_docs, TokenCountCache(spark, str(tmp_path), Tokenizer.load(BYTES))
    ).isEmpty()


def test_query_matches_reference_tokenizer(spark, small_tables):
    expected = expected_counts(BYTES, read_texts(small_tables).items())
    assert rows(queries.token_counts(spark, small_tables)) == [
        (*row, row[2] > 512) for row in expected
    ]
