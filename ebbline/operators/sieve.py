"""Bloom filter prefiltering to keep non-matching rows out of a join's shuffle.

A fixed-size Bloom filter is built from one side's join keys. It has no false negatives, so the join stays
exact at any scale: once saturated, on the order of a hundred million keys, the filter simply passes every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum rows in the Bloom filter. At two longs per row this is 16 MiB, small enough to broadcast.
SIEVE_SLOTS = 1 << 20


def sift_by(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_slots: int = SIEVE_SLOTS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose join key may be in `keys_df` and rows whose key definitely is not."""
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    slot = F.expr(f"pmod(shiftright({key_hash}, 6), {num_slots})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    keys_df = keys_df.select(
        *[F.col(name).try_cast(df.schema[name].dataType).alias(name) for name in on]
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(slot.alias("sieve_slot")).agg(
            F.bit_or(bit_mask).alias("sieve_bits")
        )
    )
    might_match = (slot == F.col("sieve_slot")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def join_prefiltered(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an 'inner', 'left_semi' or 'left_anti' join, shuffling only candidate matches. `keys_df` is read twice."""
    candidates_df, unmatched_df = sift_by(df, keys_df, on)
    joined_df = candidates_df.join(keys_df, list(on), how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df
