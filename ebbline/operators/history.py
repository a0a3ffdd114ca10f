"""Window features over a rider's history. They all share one shuffle and one sort with churn labelling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.functions.calendar import weeks_between
from ebbline.functions.numeric import fill_non_finite, sum_of_squares
from ebbline.schemas import PERIOD

_PREVIOUS_PREFIX = "_previous_"


def _history_window(entity: str) -> WindowSpec:
    return Window.partitionBy(entity).orderBy(*PERIOD)


def with_tenure(panel: DataFrame, entity: str) -> DataFrame:
    """Add `tenure`: calendar weeks since the entity's first row. Churn does not reset it."""
    cumulative_window = _history_window(entity).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return panel.withColumn(
        "tenure",
        weeks_between("week_start", F.min("week_start").over(cumulative_window)),
    )


def with_effort(panel: DataFrame) -> DataFrame:
    """Add deliveries^2 + hours^2 and deliveries^2 + tenure^2, plus their log transforms to reduce skew."""
    sums = {
        "sqr_orders_working_hours": sum_of_squares(
            "completed_deliveries", "working_hours"
        ),
        "sqr_orders_tenure": sum_of_squares("completed_deliveries", "tenure"),
    }
    return panel.withColumns(
        {**sums, **{f"log_{name}": F.ln(value) for name, value in sums.items()}}
    )


def with_variations(
    panel: DataFrame,
    entity: str,
    sources: Mapping[str, str],
    fill_value: float,
    keep_previous: bool = False,
) -> DataFrame:
    """Add the relative change of each source column since the previous active week.

    `fill_value` is used on an entity's first row, on the first row after churn, and where the previous value is 0.
    With `keep_previous`, the lagged values are also added, for use by `pack_variations`.
    """
    window = _history_window(entity)
    is_retained = F.lag("label").over(window) == 0
    changes = {
        name: F.when(is_retained, F.try_divide(source, F.lag(source).over(window)) - 1)
        for name, source in sources.items()
    }
    lagged = {
        _PREVIOUS_PREFIX + source: F.lag(source).over(window)
        for source in sources.values()
        if keep_previous
    }
    return panel.withColumns(changes | lagged).withColumns(
        {name: fill_non_finite(name, fill_value) for name in changes}
    )


def pack_variations(panel: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Null out variations derivable from the row's lagged values. Raw measures compress well, but ratios do not."""
    return panel.withColumns(
        {
            name: F.nullif(F.col(name), change)
            for name, change in _changes(panel, sources).items()
        }
    )


def unpack_variations(packed: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Recompute the nulled variations. The exact inverse of `pack_variations`."""
    return packed.withColumns(
        {
            name: F.coalesce(name, change)
            for name, change in _changes(packed, sources).items()
        }
    )


def _changes(panel: DataFrame, sources: Mapping[str, str]) -> dict[str, Column]:
    sources_with_lag = {
        name: source
        for name, source in sources.items()
        if _PREVIOUS_PREFIX + source in panel.columns
    }
    return {
        name: F.try_divide(source, _PREVIOUS_PREFIX + source) - 1
        for name, source in sources_with_lag.items()
    }


def with_rolling_mean(
    panel: DataFrame, entity: str, value_col: str, window_size: int = 3
) -> DataFrame:
    """Add `rolling_mean` over the last `window_size` active weeks, and `rows_used`, which is lower for early rows."""
    window = _history_window(entity).rowsBetween(1 - window_size, Window.currentRow)
    return panel.withColumns(
        {
            "rows_used": F.count(value_col).over(window).cast("int"),
            "rolling_mean": F.avg(value_col).over(window),
        }
    )
