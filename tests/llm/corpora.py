"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.session import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st", "ll")
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row row_hash document kept size rate copies draw target node digest terms spans result item length offset "
    "score host verdict n_words n_tokens count position known sieve_slot _copy _start"
).split()


def prose(seed: int, length: int = 100) -> str:
    """Generate text from random pseudo-words. Different seeds produce texts with almost no overlap."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=length))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# (doc_id, text, lang, source) rows covering nulls in every column, blank, short and very long texts, and duplicates.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\r\n\x0b\x0c", None, "a"),
    (4, "One", "en", "a"),
    (5, "oNE", "en", "b"),
    (6, "É\u00a0é \U0001f600\u2003x\x00y\x85z\nİ <|endoftext|>", "fr", "é"),
    (7, prose(7, 120_000), "en", "a"),
    (8, prose(8), "en", "b"),
    (8, prose(8), "en", "b"),
    (9, prose(9), "en", "b"),
    (9, prose(10), "en", "b"),
    (None, prose(11), "en", "B"),
    (None, None, None, None),
    (-(2**63), "x" * 50_000, "en", "a"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_local_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES})


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `tests.support.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
