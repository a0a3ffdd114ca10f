"""Key and hash expressions for riders and rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonymize(identifier: Column, salt: str = "") -> Column:
    """Return the SHA-256 hex digest of an id cast to string. Without a salt, small ids can be brute-forced."""
    id_string = identifier.cast("string")
    return F.sha2(F.concat(F.lit(salt), id_string) if salt else id_string, 256)


def row_key(*columns: str) -> Column:
    """Concatenate the columns as strings, with no padding or separator."""
    return F.concat(*[F.col(name).cast("string") for name in columns])


def seeded_hash(seed: int, *columns: str) -> Column:
    """Return a deterministic 64-bit hash of the seed and key columns, independent of partitioning and row order."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)
