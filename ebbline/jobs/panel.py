"""Build the labelled feature panel used by all models from weekly activity."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline import schemas
from ebbline.operators.churn_tables import with_entity_odds
from ebbline.operators.cleaning import FeedOutline, clean_activity, is_warm_up
from ebbline.operators.extras import get_extra_features
from ebbline.operators.history import (
    pack_variations,
    unpack_variations,
    with_effort,
    with_tenure,
    with_variations,
)
from ebbline.operators.joins import union_by_name
from ebbline.operators.labels import label_churn
from ebbline.operators.loading import match_lookup, pseudonymize_riders
from ebbline.operators.profiling import (
    describe_columns,
    count_missing_values,
    compute_weekly_mean,
)
from ebbline.operators.quantiles import with_quantile_bucket
from ebbline.operators.scaling import PrincipalComponents, Scaling
from ebbline.operators.validation import require_complete_and_unique
from ebbline.session import run_concurrently
from ebbline.settings import PanelRules
from ebbline.storage.scratch import materialize
from ebbline.storage.workspace import Workspace


@dataclass(frozen=True)
class Activity:
    """Raw weekly rows and their rider lookup, with methods that build the derived panels.

    The panels are keyed by the 8-byte `rider_id`, which shuffles and sorts much faster than its 64-byte hash.
    Pass them through `pseudonymize_riders` before storing or displaying them.
    """

    weeks: DataFrame
    lookup: DataFrame
    rules: PanelRules = PanelRules()

    def loaded(self) -> DataFrame:
        return match_lookup(self.weeks, self.lookup)

    def cleaned(self) -> DataFrame:
        return clean_activity(self.weeks, self.lookup, self.rules)

    def labelled(self) -> DataFrame:
        outline = FeedOutline.measure(self.weeks, self.lookup, self.rules)
        cleaned = clean_activity(self.weeks, self.lookup, self.rules, outline)
        return label_churn(
            cleaned, "rider_id", self.rules.gap_weeks, horizon=outline.evident_horizon
        )

    def with_history(self) -> DataFrame:
        return build_history_panel(self.labelled(), "rider_id", self.rules)

    def for_training(self) -> DataFrame:
        return with_rider_odds(
            build_history_panel(
                self.labelled(), "rider_id", self.rules, keep_previous=True
            ),
            "rider_id",
        )


def build_history_panel(
    labelled: DataFrame, entity: str, rules: PanelRules, keep_previous: bool = False
) -> DataFrame:
    """Drop the warm-up weeks from labelled rows, then add tenure, effort and weekly change features."""
    panel = with_effort(with_tenure(labelled.where(~is_warm_up(rules)), entity))
    return with_variations(
        panel,
        entity,
        schemas.VARIATION_FEATURES,
        rules.undefined_variation,
        keep_previous,
    )


def with_rider_odds(history: DataFrame, entity: str) -> DataFrame:
    """Add each rider's odds to a history panel, so that `store_design` can balance it without a join.

    The computation reuses the history panel's shuffle. Rows must not be added or dropped before `store_design`.
    """
    return with_entity_odds(history, entity, schemas.RIDER_ODDS)


def with_peer_decile(panel: DataFrame) -> DataFrame:
    """Add each row's `decile` of deliveries among the riders of the same city and week."""
    return with_quantile_bucket(
        panel, "completed_deliveries", 10, "decile", schemas.PEER_GROUP
    )


def fit_components(panel: DataFrame) -> PrincipalComponents:
    """Fit PCA on the measures, the effort features and any extra features."""
    scaling = Scaling.fit(
        panel, (*schemas.COMPONENT_INPUTS, *get_extra_features(panel))
    )
    return PrincipalComponents.fit(panel, scaling, len(schemas.COMPONENT_SCORES))


def with_fitted_features(
    panel: DataFrame, components: PrincipalComponents
) -> DataFrame:
    """Set the PCA scores and min-max scaled measures, using statistics that may be fitted on another panel.

    Values are not clipped. They are null if the statistics were fitted on an empty panel.
    """
    if not components.scaling.rows:
        null_value = F.lit(None).cast("double")
        return panel.withColumns(
            dict.fromkeys(
                [*schemas.COMPONENT_SCORES, *schemas.MINMAX_FEATURES], null_value
            )
        )
    return components.scaling.minmax(
        components.project(panel, schemas.COMPONENT_SCORES), schemas.MINMAX_FEATURES
    )


def add_panel_features(history: DataFrame) -> tuple[DataFrame, PrincipalComponents]:
    """Add panel-wide features to a pseudonymised history panel, and return it with the fitted components."""
    # Effort features and weekly changes compress poorly, so recomputing them is cheaper than materializing them.
    packed = materialize(
        pack_variations(
            history.drop(*schemas.EFFORT_FEATURES), schemas.VARIATION_FEATURES
        )
    )
    panel = with_effort(unpack_variations(packed, schemas.VARIATION_FEATURES))
    ranked, components = run_concurrently(
        panel.sparkSession,
        [lambda: with_peer_decile(panel), lambda: fit_components(panel)],
    )
    leading_cols = [
        *schemas.ROW_KEY,
        "week_start",
        *schemas.CATEGORIES,
        *schemas.MEASURES,
        "label",
    ]
    derived_cols = [
        name for name in schemas.NUMERIC_FEATURES if name not in leading_cols
    ]
    optional_cols = [
        name
        for name in (*get_extra_features(panel), schemas.RIDER_ODDS)
        if name in panel.columns
    ]
    return (
        with_fitted_features(ranked, components).select(
            *leading_cols, *derived_cols, *optional_cols
        ),
        components,
    )


def store_feature_panel(
    build_history: Callable[[], DataFrame], workspace: Workspace, validate: bool = False
) -> DataFrame:
    """Store `feature_panel`, its `principal_components`, and the `feature_preparation` needed for scoring.

    `build_history` is called only if one of these tables is missing.
    """
    return store_training_panel(build_history, workspace, validate)[0]


def store_training_panel(
    build_history: Callable[[], DataFrame], workspace: Workspace, validate: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Store the same tables as `store_feature_panel`, from a history panel passed through `with_rider_odds`.

    Returns the stored panel and the same rows for `store_design`; only the latter include the odds.
    A run that resumes after the panel was stored returns the stored panel for both.
    """
    build = cache(lambda: add_panel_features(build_history()))
    resumed = workspace.finished("feature_panel")

    def build_feature_panel() -> DataFrame:
        panel = build()[0].drop(schemas.RIDER_ODDS)
        return (
            require_complete_and_unique(panel, schemas.ROW_KEY) if validate else panel
        )

    workspace.store("principal_components", lambda: build()[1].summary(workspace.spark))
    workspace.store("feature_preparation", lambda: build()[1].to_frame(workspace.spark))
    stored = workspace.store("feature_panel", build_feature_panel)
    return stored, stored if resumed else build()[0]


def profile_stages(**stages: DataFrame) -> DataFrame:
    """Run `describe_columns` on the period and measure columns of each named pipeline `stage`."""

    def make_profile_task(stage: str) -> Callable[[], DataFrame]:
        columns = [*schemas.PERIOD, *schemas.MEASURES]
        return lambda: describe_columns(stages[stage], columns).select(
            F.lit(stage).alias("stage"), "*"
        )

    spark = next(iter(stages.values())).sparkSession
    return union_by_name(*run_concurrently(spark, map(make_profile_task, stages)))


def store_cleaned_panel(activity: Activity, workspace: Workspace) -> DataFrame:
    """Store the validated `cleaned_panel`, along with data profiles from before and after cleaning."""
    cleaned = materialize(pseudonymize_riders(activity.cleaned()))
    return workspace.store_all(
        cleaned_panel=lambda: require_complete_and_unique(cleaned, schemas.ROW_KEY),
        column_profiles=lambda: profile_stages(
            loaded=activity.loaded(), cleaned=cleaned
        ),
        null_counts=lambda: count_missing_values(activity.weeks),
        weekly_mean_deliveries=lambda: compute_weekly_mean(
            activity.weeks, "completed_deliveries", "mean_deliveries"
        ),
    )["cleaned_panel"]
