"""Class balancing, exact-size train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their key and then numbered. Unlike `randomSplit`, the same keys and
seed give the same assignment regardless of row order or partitioning. Keys must be unique.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.identity import seeded_hash
from ebbline.functions.numeric import to_exact_fraction
from ebbline.operators.churn_tables import compute_entity_odds
from ebbline.operators.joins import union_by_name
from ebbline.operators.quantiles import value_counts
from ebbline.operators.ranking import with_random_position
from ebbline.storage.scratch import materialize


def select_balanced_entities(
    labelled_df: DataFrame, entity: str, quantile: float
) -> DataFrame:
    """Return the churners whose `odds` exceed the given quantile among all churners, with their row counts.

    Joining the result back to the input reduces class imbalance. Pass only the training rows to leave
    the test rows unaffected.
    """
    return _filter_above_quantile(
        _materialize_entity_odds(labelled_df, entity), quantile
    )


def compute_balancing_funnel(
    labelled_df: DataFrame, entity: str, quantile: float
) -> DataFrame:
    """Report entity count, row count and churn rate before balancing and after each of its two filters."""
    odds_df = _materialize_entity_odds(labelled_df, entity)
    steps = {
        "unbalanced": odds_df,
        "never_churned": odds_df.where("churn_rows > 0"),
        "low_odds": _filter_above_quantile(odds_df, quantile),
    }
    return union_by_name(
        *[
            remaining_df.selectExpr(
                f"{step} as step",
                f"'{rule}' as rule",
                "count(*) as riders_left",
                "coalesce(sum(n_rows), 0) as rows_left",
                "sum(churn_rows) / sum(n_rows) as churn_share",
                "min(odds) as lowest_odds",
            )
            for step, (rule, remaining_df) in enumerate(steps.items())
        ]
    )


def _materialize_entity_odds(labelled_df: DataFrame, entity: str) -> DataFrame:
    odds_df = compute_entity_odds(labelled_df, entity).withColumnRenamed(
        "churn_odds", "odds"
    )
    return materialize(
        odds_df.selectExpr(
            entity, "churn_rows + no_churn_rows as n_rows", "churn_rows", "odds"
        )
    )


def _filter_above_quantile(odds_df: DataFrame, quantile: float) -> DataFrame:
    """Keep churners whose odds exceed the given quantile.

    No values lie between an interpolated quantile and its lower neighbour, so that neighbour is the cutoff.
    """
    churners = odds_df.where("churn_rows > 0")
    # Safe to collect: odds are ratios of week counts, so the date range bounds their cardinality.
    counts = dict(sorted(value_counts(churners, "odds").collect()))
    quantile_index = (sum(counts.values()) - 1) * to_exact_fraction(quantile)
    cutoff = next(
        (
            value
            for value, cumulative_count in zip(counts, accumulate(counts.values()))
            if cumulative_count > quantile_index
        ),
        None,
    )
    return churners.where(F.col("odds") > F.lit(cutoff))


def split_by_train_share(
    df: DataFrame, key: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Add `split`: 'train' for share * n of the rows, rounded half to even, and 'test' for the rest."""
    fraction = to_exact_fraction(share)
    # Integer expression with the same sign as share * n - (position - 1/2).
    margin = f"2 * group_size * {fraction.numerator} - (2 * position - 1) * {fraction.denominator}"
    split_expr = f"if({margin} > 0 or {margin} = 0 and position % 2 = 0, 'train', 'test') as split"
    return with_random_position(df, [], key, seed).select(
        *df.columns, F.expr(split_expr)
    )


def build_split_expr(splits_df: DataFrame, key: Sequence[str], seed: int) -> Column:
    """Build an expression that reproduces each key's `split` in `splits_df` without a join.

    `splits_df` must come from `split_by_train_share` with the same seed. Train keys sort first in hash
    order, so the last train key marks the split boundary.
    """
    sort_key = F.struct(seeded_hash(seed, *key).alias("_draw"), *key)
    (last_train_key,) = splits_df.where("split = 'train'").agg(F.max(sort_key)).first()
    if last_train_key is None:
        return F.lit("test")
    boundary = F.struct(*map(F.lit, last_train_key)).cast(
        splits_df.select(sort_key).schema[0].dataType
    )
    return F.when(sort_key <= boundary, "train").otherwise("test")


def split_by_test_share(
    df: DataFrame, key: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Add `split`: 'test' for share * n of the rows, rounded up, and 'train' for the rest."""
    fraction = to_exact_fraction(share)
    split_expr = f"if((position - 1) * {fraction.denominator} < group_size * {fraction.numerator}, 'test', 'train') as split"
    return with_random_position(df, [], key, seed).select(
        *df.columns, F.expr(split_expr)
    )


def with_folds(
    df: DataFrame,
    key: Sequence[str],
    num_folds: int,
    seed: int,
    stratify_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based `fold` column. Within each stratum, fold sizes differ by at most one row."""
    fold_expr = F.expr(f"int((position - 1) % {num_folds}) as fold")
    return with_random_position(df, stratify_by, key, seed).select(
        *df.columns, fold_expr
    )
