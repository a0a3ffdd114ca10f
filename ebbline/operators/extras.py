"""Extra numeric activity columns that are not part of the known schema.

In panels and models, extra column names are prefixed to avoid collisions with built-in feature names.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ebbline.schemas import TABLES

PREFIX = "extra_"

_KNOWN_COLUMNS = TABLES["rider_weeks"].names


def extra_feature(column: str) -> str:
    """Return an extra column's feature name, escaping characters other than a-z, digits and `_` as code points."""
    return PREFIX + re.sub("[^a-z0-9_]", lambda match: f"_{ord(match[0])}_", column)


def get_extra_features(panel: DataFrame) -> tuple[str, ...]:
    """Return the names of a panel's extra features, in column order."""
    return tuple(name for name in panel.columns if name.startswith(PREFIX))


def find_unknown_numeric_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the numeric columns of raw activity outside the known schema, for `PanelRules.extra_columns`."""
    return tuple(
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in _KNOWN_COLUMNS
    )


def with_extra_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the known raw activity columns, then `columns` cast to double and aliased to their feature names."""
    extras = [
        F.col(f"`{name.replace('`', '``')}`").cast("double").alias(extra_feature(name))
        for name in columns
    ]
    return df.select(*_KNOWN_COLUMNS, *extras)
