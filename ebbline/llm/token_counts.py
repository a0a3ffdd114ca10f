"""Count tokens using a cache keyed by content digest, so that no text is encoded twice."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.selection import (
    KEY,
    semi_join_documents,
    row_hash,
    anti_join_documents,
)
from ebbline.llm.tokenizer import Tokenizer
from ebbline.llm.words import map_texts, clean_text
from ebbline.operators.joins import join_null_safe
from ebbline.session import create_local_df
from ebbline.storage.scratch import keeps_only_result, materialize
from ebbline.storage.table import Table


class TokenCountCache:
    """Persistent token counts for one tokenizer version, stored in a folder that multiple versions can share.

    Each version has a subfolder named after its digest, so lookups never scan another version's counts. Appends
    become visible atomically. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._table = Table(spark, f"{folder.rstrip('/')}/{tokenizer.digest}")

    def read(self) -> DataFrame:
        """Return one row per `content_digest`, with its `n_tokens`."""
        if self._table.last_tag() is None:
            return create_local_df(
                self._table.spark, [], "content_digest binary, n_tokens long"
            )
        return self._table.read()

    def append(self, counts: DataFrame) -> None:
        """Append token counts. Their digests must not already be in the cache."""
        self._table.append(counts, tag=str(len(self._table.history())))

    def content_digest(self) -> Column:
        """Return the SHA-256 of `text`, normalised only in ways that preserve its token count.

        Null becomes an empty string, and whitespace runs collapse to one space if the tokenizer treats them alike.
        """
        text = clean_text()
        if self.tokenizer.ignores_spacing:
            text = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
        return F.unhex(F.sha2(text, 256)).alias("content_digest")


@keeps_only_result
def count_tokens(docs: DataFrame, cache: TokenCountCache) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row. Both counts are 0 for null or empty text.

    One text per uncached digest is encoded, and its count is appended to the cache. Duplicate texts and rows get
    the same count. The joins operate on digests, so most texts are never shuffled.
    """
    n_bytes = F.octet_length(clean_text()).cast("long").alias("n_bytes")
    digests = materialize(
        docs.select("doc_id", row_hash(), n_bytes, cache.content_digest())
    )
    row_counts = digests.groupBy("content_digest", *KEY).agg(
        F.count("*").alias("repeats")
    )
    representatives = row_counts.groupBy("content_digest").agg(
        F.min(F.struct("repeats", *KEY)).alias("first")
    )
    cache_misses = materialize(
        representatives.join(cache.read(), "content_digest", "left_anti").select(
            "first.*"
        )
    )
    if not cache_misses.isEmpty():
        encode = cache.tokenizer.encoder(docs.sparkSession)
        texts = _get_uncached_texts(
            docs.select("doc_id", "text"), digests, cache_misses
        ).select("text", cache.content_digest())
        cache.append(
            map_texts(
                texts,
                ["content_digest"],
                lambda batch: [encode(batch).sizes],
                "n_tokens long",
            )
        )
    return digests.join(cache.read(), "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _get_uncached_texts(
    docs: DataFrame, digests: DataFrame, cache_misses: DataFrame
) -> DataFrame:
    """Return one row per cache miss, shuffling either the misses or the remaining rows, whichever are fewer."""
    unique_keys = cache_misses.where("repeats = 1")
    duplicate_keys = cache_misses.where("repeats > 1")
    if 2 * unique_keys.count() < digests.count():
        texts = semi_join_documents(docs, unique_keys)
    else:
        texts = anti_join_documents(
            docs,
            materialize(
                join_null_safe(digests.select(*KEY), unique_keys, KEY, "left_anti")
            ),
        )
    return (
        texts
        if duplicate_keys.isEmpty()
        else texts.unionByName(semi_join_documents(docs, duplicate_keys).distinct())
    )
