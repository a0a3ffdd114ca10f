"""Tokenization of texts into words, terms and n-grams.

A word is a sequence of characters other than ASCII whitespace. A term is a lowercased sequence of letters and
digits. Tasks represent both as 64-bit hashes, and split or hash each distinct word only once per batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.llm.ragged import Ragged, ranges

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[\pL\pN\pM]+"
# Texts are processed in slices of about this size to bound task memory regardless of Spark's batch size.
SLICE_BYTES = 1 << 21

_TERM_SEPARATOR = r"[^\pL\pN\pM]+"
# 2^64 divided by the golden ratio, as a signed integer.
_GOLDEN_RATIO_64 = np.int64(-0x61C8864680B583EB)


def clean_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.regexp_count(clean_text(), F.lit(WORD)).cast("long")


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `SLICE_BYTES` of text, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        for start, end in pairwise(
            np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)
            # Arrow's pool otherwise retains freed memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[pa.Array], Sequence],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each slice of texts and return `keep_cols` followed by its output, whose schema is `ddl`."""
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(ddl)]
    )

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            *passthrough, texts = batch.columns
            yield pa.record_batch([*passthrough, *func(texts)], names=schema.names)

    return df.select(*keep_cols, clean_text().alias("text")).mapInArrow(
        map_batches, schema
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into words, returning each text's vocabulary indices and the vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    words = Ragged.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(token_lists).to_numpy()
    )
    return words.where(pc.binary_length(tokens).to_numpy() > 0), encoded.dictionary


def split_terms(texts: pa.Array, punctuation: bool = False) -> tuple[Ragged, pa.Array]:
    """Like `split_words`, but for terms. With `punctuation`, separator sequences within words are also tokens."""
    words, vocabulary = split_words(texts)
    lowered = pc.utf8_lower(vocabulary)
    non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    spaced = pc.replace_substring_regex(
        lowered.filter(non_alnum), _TERM_SEPARATOR, r" \0 " if punctuation else " "
    )
    terms_by_word, term_vocabulary = split_words(
        pc.replace_with_mask(lowered, non_alnum, spaced)
    )
    return words.expand(terms_by_word), term_vocabulary


def hash_tokens(tokens: Ragged, vocabulary: pa.Array) -> Ragged:
    """Convert the output of `split_words` or `split_terms` to token hashes."""
    return tokens.holding(hash_strings(vocabulary)[tokens.values])


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    combined = 0
    for column in columns:
        combined = (combined ^ column) * _GOLDEN_RATIO_64
        combined ^= (combined.view(np.uint64) >> np.uint64(32)).view(np.int64)
    return combined


def ngrams(hashes: Ragged, width: int, whole_if_short: bool = False) -> Ragged:
    """Hash each n-gram of `width` tokens. With `whole_if_short`, a shorter non-empty row counts as one n-gram."""
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], width - 1), 0)
    windows = combine_hashes(
        padded[shift : len(padded) - width + 1 + shift] for shift in range(width)
    )
    counts = np.maximum(hashes.sizes - width + 1, (hashes.sizes > 0) & whole_if_short)
    starts = ranges(hashes.offsets[:-1] + np.arange(len(hashes)) * (width - 1), counts)
    return starts.holding(windows[starts.values])


def families(hashes: Ragged) -> np.ndarray:
    """Return each text's 5-gram MinHash, a group ID shared by its exact duplicates and most near duplicates."""
    return ngrams(hashes, 5, whole_if_short=True).reduce(np.minimum)
