"""Join results computed on narrow tables back to the documents without shuffling every text.

Rows are prefiltered with a fixed-size Bloom filter over the narrow table's join keys. Rows that it rules out skip the
shuffle, and only the remaining candidates enter the exact join. The result is exact at any scale: once the filter
saturates, on the order of a hundred million keys, it simply passes every row to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup, join_null_safe, union_by_name
from ebbline.operators.sieve import SIEVE_SLOTS, sift_by

# Join key that identifies a document in a narrow table. The hash distinguishes rows with duplicate or null ids.
KEY = ["doc_id", "row_hash"]


def null_safe_hash(*columns: str) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, also depends on which columns are null."""
    return F.xxhash64(F.lit(len(columns)), *columns, *map(F.isnull, columns))


def row_hash(extra_cols: Sequence[str] = ()) -> Column:
    """Build the `row_hash` column of `KEY` from the id, the text and any extra columns that a result depends on."""
    return null_safe_hash("doc_id", "text", *extra_cols).alias("row_hash")


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key_col` value may occur in `keys` and those whose value definitely does not."""
    return sift_by(rows, keys, [key_col], SIEVE_SLOTS)


def semi_join_documents(
    docs: DataFrame, keys: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the documents whose `KEY` is in `keys`. Most efficient when few documents match."""
    candidates, _ = prefilter_by_keys(
        _with_join_key(docs, extra_cols), keys, "row_hash"
    )
    return join_null_safe(candidates, keys.select(*KEY), KEY, "left_semi").select(
        "document.*"
    )


def anti_join_documents(
    docs: DataFrame, keys: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the documents whose `KEY` is not in `keys`. Most efficient when few documents are removed."""
    candidates, unmatched = prefilter_by_keys(
        _with_join_key(docs, extra_cols), keys, "row_hash"
    )
    return unmatched.unionByName(
        join_null_safe(candidates, keys.select(*KEY), KEY, "left_anti")
    ).select("document.*")


def left_join_details(docs: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each document, as a `document` struct, to `details`, which must have at most one row per `KEY`."""
    candidates, unmatched = prefilter_by_keys(
        _with_join_key(docs, ()), details, "row_hash"
    )
    return union_by_name(
        unmatched, join_null_safe(candidates, details, KEY, "left")
    ).drop(*KEY)


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the documents to `labels` on `doc_id`. Assumes that `labels` is cheap to read twice."""
    valid_labels = labels.where("doc_id is not null")
    return join_lookup(
        prefilter_by_keys(docs, valid_labels, "doc_id")[0], valid_labels, ["doc_id"]
    )


def _with_join_key(docs: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    return docs.select(F.struct("*").alias("document"), "doc_id", row_hash(extra_cols))
