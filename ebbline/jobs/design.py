"""Build balanced train and test design matrices from the feature panel."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.identity import row_key
from ebbline.operators.encoding import CONSTANT_COLUMN, FeatureLayout, FeatureTable
from ebbline.operators.extras import get_extra_features
from ebbline.operators.joins import union_by_name
from ebbline.operators.sampling import (
    select_balanced_entities,
    build_split_expr,
    split_by_train_share,
    with_folds,
)
from ebbline.operators.sieve import join_prefiltered
from ebbline.schemas import CATEGORIES, NUMERIC_FEATURES, PERIOD, RIDER_ODDS, ROW_KEY
from ebbline.session import run_concurrently, create_local_df
from ebbline.settings import ClassifierSettings, SearchSettings
from ebbline.storage.workspace import Workspace

SPLITS = ("train", "test")


@dataclass(frozen=True)
class Design:
    """The stored design matrices, their `features` metadata, and a `summary` with one row per split."""

    features: FeatureTable
    rows: DataFrame
    summary: DataFrame

    @classmethod
    def load(cls, workspace: Workspace) -> "Design":
        """Load the design that `store_design` wrote to the workspace."""
        feature_table = FeatureTable.from_frame(workspace.read("features"))
        return cls(
            feature_table,
            workspace.read("matrices").select(*_get_matrix_columns(feature_table)),
            workspace.read("split_summary"),
        )

    @cached_property
    def layout(self) -> FeatureLayout:
        """The feature layout used by the models."""
        return FeatureLayout.from_frame(self.features.frame)

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")

    def only(self, feature_names: Collection[str]) -> "Design":
        """Return a design with the same rows, restricted to the given features.

        Models require at least one numeric feature, so a constant column is added if none is selected.
        """
        layout = self.layout.only(feature_names)
        feature_table = replace(
            layout, numbers=layout.numbers or (CONSTANT_COLUMN,)
        ).to_table(self.rows.sparkSession)
        encoded = feature_table.encode(self.layout.decode(self.rows)).withColumn(
            "width", F.lit(feature_table.width)
        )
        return Design(
            feature_table,
            encoded.select(*_get_matrix_columns(feature_table)),
            self.summary,
        )

    def has_both_classes(self) -> bool:
        """Return whether the training set contains both classes, as required to fit a classifier."""
        return not self.summary.where(
            "split = 'train' and churn_share > 0 and churn_share < 1"
        ).isEmpty()


def split_riders(
    panel: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> DataFrame:
    """Return the riders selected by class balancing, with their row counts, `odds` and train/test `split`."""
    balanced_riders = select_balanced_entities(
        panel, "rider_key", settings.odds_quantile
    )
    return split_by_train_share(
        balanced_riders, ["rider_key"], settings.train_share, settings.split_seed
    )


def assign_stratified_folds(
    train: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the key, label and cross-validation `fold` of each training row, stratified by label."""
    return with_folds(
        train.select(*ROW_KEY, "label"),
        ROW_KEY,
        settings.folds,
        settings.fold_seed,
        ["label"],
    )


def store_design(
    features: DataFrame,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> Design:
    """Write `rider_split`, the ordered `features`, `matrices` partitioned by split, and `split_summary`."""
    spark = workspace.spark
    rider_splits = workspace.store(
        "rider_split", lambda: split_riders(features, settings)
    )
    balanced = _filter_to_split_riders(rider_splits, features, settings.split_seed)
    numeric_cols = (*NUMERIC_FEATURES, *get_extra_features(features))
    if workspace.finished("features"):
        feature_table = FeatureTable.from_frame(workspace.read("features"))
    else:
        feature_table = FeatureTable.fit(balanced, numeric_cols, CATEGORIES)

    def build_matrices() -> DataFrame:
        keyed_rows = balanced.withColumns(
            {
                "row_key": row_key(*PERIOD, "rider_key"),
                "width": F.lit(feature_table.width),
            }
        )
        return feature_table.encode(keyed_rows).select(
            *_get_matrix_columns(feature_table)
        )

    # A partitioned write of an empty DataFrame would leave no file to read the schema from.
    partition_by = ["split"] if feature_table.width > len(numeric_cols) else []
    # Writing each split in its own pass avoids a sort, but would repeat the shuffle if the rows come from a join.
    write_passes = SPLITS if partition_by and RIDER_ODDS in features.columns else ()
    write_tasks = [
        lambda: workspace.store("matrices", build_matrices, partition_by, write_passes),
        lambda: workspace.store(
            "split_summary", lambda: summarize_splits(rider_splits)
        ),
        lambda: workspace.store("features", lambda: feature_table.frame),
    ]
    matrices, summary, feature_metadata = run_concurrently(spark, write_tasks)
    return Design(
        replace(feature_table, frame=feature_metadata),
        matrices.select(*_get_matrix_columns(feature_table)),
        summary,
    )


def _filter_to_split_riders(
    rider_splits: DataFrame, features: DataFrame, seed: int
) -> DataFrame:
    """Filter the panel to the riders returned by `split_riders` and add their `split`.

    Balancing keeps every rider at or above an odds threshold. If the panel has the rider odds column, that threshold
    and the split boundary replace the join on riders, which avoids a broadcast or shuffle.
    """
    if RIDER_ODDS not in features.columns:
        return join_prefiltered(
            features, rider_splits.select("rider_key", "split"), ["rider_key"]
        )
    (min_odds,) = rider_splits.agg(F.min("odds")).first()
    balanced = features.where(F.col(RIDER_ODDS) >= F.lit(min_odds))
    return balanced.withColumn(
        "split", build_split_expr(rider_splits, ["rider_key"], seed)
    )


def _get_matrix_columns(feature_table: FeatureTable) -> list[str]:
    return [
        *ROW_KEY,
        "row_key",
        "split",
        "label",
        *feature_table.numbers,
        *feature_table.slot_columns,
        "width",
    ]


def summarize_splits(rider_splits: DataFrame) -> DataFrame:
    """Aggregate `split_riders` output to rider count, row count and churn share per split, including empty splits."""
    all_splits = create_local_df(
        rider_splits.sparkSession, [(name,) for name in SPLITS], "split string"
    )
    return (
        union_by_name(rider_splits, all_splits)
        .groupBy("split")
        .agg(
            F.expr("count(n_rows) as riders"),
            F.expr("coalesce(sum(n_rows), 0) as n_rows"),
            F.expr("sum(churn_rows) / sum(n_rows) as churn_share"),
        )
    )
