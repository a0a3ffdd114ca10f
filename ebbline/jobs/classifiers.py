"""Training, persistence, evaluation and scoring for the churn classifiers."""

from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import sum_columns
from ebbline.jobs.design import Design, assign_stratified_folds
from ebbline.models.boosting.model import BoostedModel
from ebbline.models.boosting.search import random_search, settings_of
from ebbline.models.forest import ForestModel, feature_importance
from ebbline.models.logistic import LogisticModel
from ebbline.operators import roc
from ebbline.operators.encoding import FeatureLayout
from ebbline.operators.joins import union_by_name
from ebbline.operators.ranking import with_position
from ebbline.operators.validation import require_disjoint
from ebbline.schemas import PERIOD, ROW_KEY
from ebbline.session import run_concurrently, create_local_df
from ebbline.settings import ClassifierSettings
from ebbline.storage.scratch import materialize
from ebbline.storage.workspace import Workspace

Model = LogisticModel | ForestModel | BoostedModel

# Maps each classifier kind to its model class and the `ClassifierSettings` field passed to `fit`.
MODEL_REGISTRY = {
    "logistic": (LogisticModel, "logistic_penalty"),
    "forest": (ForestModel, "forest"),
    "boosted": (BoostedModel, "boosting"),
}
BASELINE = "logistic"


@dataclass(frozen=True)
class Classifier:
    """A model and its decision threshold. Both are None if the training set was missing a class."""

    layout: FeatureLayout
    model: Model | None
    threshold: float | None

    @classmethod
    def load(cls, workspace: Workspace) -> "Classifier":
        """Load the classifier that `train_classifier` saved to the workspace."""
        if (
            workspace.table("model/features").last_tag()
            != workspace.table("threshold").last_tag()
        ):
            raise ValueError(
                f"the training in {workspace.folder} is unfinished; resume it before scoring"
            )
        layout = FeatureLayout.from_frame(workspace.read("model/features"))
        return cls(layout, _load_model(workspace), _load_threshold(workspace))

    def classify(self, features: DataFrame) -> DataFrame:
        """Add `unknown_levels`, `score` and `predicted` columns to a feature panel.

        `unknown_levels` counts the row's unseen category levels, which are encoded as all-zero indicators.
        """
        unknown_count = sum_columns(
            [
                F.lit(0),
                *(
                    F.isnull(slot_col).cast("int")
                    for slot_col in self.layout.slot_columns
                ),
            ]
        )
        scored = with_score(self.layout.encode(features), self.model).withColumn(
            "unknown_levels", unknown_count
        )
        return roc.with_prediction(
            scored.select(*features.columns, "unknown_levels", "score"),
            F.lit(self.threshold),
        )


def with_score(encoded: DataFrame, model: Model | None) -> DataFrame:
    """Add the model's `score` column, which is null if `model` is None."""
    return (
        model.transform(encoded)
        if model
        else encoded.withColumn("score", F.lit(None).cast("double"))
    )


def _load_threshold(workspace: Workspace) -> float | None:
    row = workspace.read("threshold").first()
    return row.threshold if row else None


def _load_model(workspace: Workspace) -> Model | None:
    model_store = workspace.child("model")
    kind, is_fitted = model_store.read("kind").first()
    return (
        MODEL_REGISTRY[kind][0].load(
            model_store, FeatureLayout.from_frame(model_store.read("features"))
        )
        if is_fitted
        else None
    )


def fit_model(
    kind: str,
    design: Design,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> Model | None:
    """Fit a model and save it with its feature layout under `model`, or load it if this run already saved one."""
    spark = workspace.spark
    model_store = workspace.child("model")
    if model_store.finished("kind"):
        return _load_model(workspace)
    model_class, settings_field = MODEL_REGISTRY[kind]
    model_store.store("features", lambda: design.layout.to_frame(spark))
    model = None
    if design.has_both_classes():
        model = model_class.fit(
            design.train, design.layout, getattr(settings, settings_field)
        )
        model.save(model_store)
    model_store.store(
        "kind",
        lambda: create_local_df(
            spark, [(kind, model is not None)], "kind string, fitted boolean"
        ),
    )
    return model


def train_classifier(
    kind: str,
    design: Design,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Fit a model, select its threshold on the training set, and return all rows with scores and predictions.

    Writes the model, `train_roc`, `auc`, `threshold`, `scored_rows` and the per-split `evaluation`.
    """

    @cache
    def compute_scores() -> DataFrame:
        model = fit_model(kind, design, workspace, settings)
        return materialize(
            with_score(design.rows, model).select(*ROW_KEY, "split", "label", "score")
        )

    group_cols = ["split"]
    if not all(map(workspace.finished, ("train_roc", "auc", "threshold"))):
        ranked = materialize(roc.rank_scores(compute_scores(), group_cols))
        ranked_train = ranked.where("split = 'train'")
        workspace.store_all(
            train_roc=lambda: roc.roc_curve(ranked_train, group_cols),
            auc=lambda: roc.roc_auc(ranked, group_cols),
            threshold=lambda: roc.find_youden_threshold(ranked_train, group_cols),
        )
    threshold = _load_threshold(workspace)
    scored = workspace.store(
        "scored_rows", lambda: roc.with_prediction(compute_scores(), F.lit(threshold))
    )

    def build_evaluation() -> DataFrame:
        metrics = (
            design.summary.join(
                workspace.read("auc").select("split", "auc"), group_cols, "left"
            )
            .withColumn("threshold", F.lit(threshold).cast("double"))
            .join(
                roc.confusion_matrix(scored, group_cols).drop("n_rows", "churn_share"),
                group_cols,
                "left",
            )
        )
        return metrics.withColumns(
            {cell: F.expr(f"if(n_rows = 0, 0, {cell})") for cell in roc.CONFUSION_CELLS}
        )

    workspace.store("evaluation", build_evaluation)
    return scored


def rank_forest_features(
    design: Design,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Write the random forest's `feature_importance` and `selected_features`, which lists every feature it uses."""
    importance = workspace.store(
        "feature_importance",
        lambda: feature_importance(
            workspace.spark,
            design.layout,
            fit_model("forest", design, workspace, settings),
        ),
    )
    workspace.store(
        "selected_features",
        lambda: importance.where("selected").select("position", "feature"),
    )
    return importance


def compare_classifiers(
    design: Design,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train each registered classifier in a child workspace named after its kind, and write `classifier_report`."""

    def train_and_evaluate(kind: str) -> DataFrame:
        model_workspace = workspace.child(kind)
        train_classifier(kind, design, model_workspace, settings)
        if kind == "forest":
            rank_forest_features(design, model_workspace, settings)
        return model_workspace.read("evaluation").select(
            F.lit(kind).alias("model"), "*"
        )

    def build_report() -> DataFrame:
        require_disjoint(design.train, design.test, "rider_key")
        evaluations = run_concurrently(
            workspace.spark,
            [partial(train_and_evaluate, kind) for kind in MODEL_REGISTRY],
        )
        return roc.with_auc_gain(union_by_name(*evaluations), BASELINE, ["split"])

    return workspace.store("classifier_report", build_report)


def tune_boosted_model(
    design: Design,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Run a random hyperparameter search, write `candidates` and `best_settings`, and train the best candidate."""

    def run_search() -> DataFrame:
        folds = assign_stratified_folds(design.train, settings.search).drop("label")
        train = materialize(design.train.join(folds, list(ROW_KEY)))
        return random_search(train, design.layout, settings.boosting, settings.search)

    candidates = workspace.store("candidates", run_search)
    best_row = workspace.store(
        "best_settings", lambda: candidates.where("position = 1")
    ).first()
    train_classifier(
        "boosted",
        design,
        workspace,
        replace(settings, boosting=settings_of(best_row, settings.boosting)),
    )
    return candidates


def tune_and_score_panel(
    features: DataFrame,
    design: Design,
    workspace: Workspace,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Run `tune_boosted_model`, score every panel row with the saved model, and return `scored_panel`.

    Also writes `riders_at_risk` and the `auc_gain` over the baseline, which is trained in a child workspace.
    """
    baseline_workspace = workspace.child(BASELINE)
    tasks = [
        partial(tune_boosted_model, design, workspace),
        partial(train_classifier, BASELINE, design, baseline_workspace),
    ]
    run_concurrently(workspace.spark, [partial(task, settings) for task in tasks])
    workspaces = {"searched": workspace, BASELINE: baseline_workspace}
    evaluations = [
        ws.read("evaluation").select(F.lit(name).alias("model"), "*")
        for name, ws in workspaces.items()
    ]
    workspace.store(
        "auc_gain",
        lambda: roc.with_auc_gain(union_by_name(*evaluations), BASELINE, ["split"]),
    )

    classifier = Classifier.load(workspace)
    list_riders_at_risk(features, classifier, workspace)
    best_candidate = (
        workspace.read("best_settings").first().candidate if classifier.model else None
    )
    rider_splits = design.rows.select("rider_key", "split").distinct()
    scored = classifier.classify(features).join(rider_splits, "rider_key", "left")
    columns = [
        *ROW_KEY,
        "split",
        "label",
        F.lit(best_candidate).cast("int").alias("candidate"),
        "score",
        "predicted",
    ]
    return workspace.store("scored_panel", lambda: scored.select(*columns))


def filter_latest_week(features: DataFrame) -> DataFrame:
    """Filter the panel to its latest year and week."""
    year, week = features.agg(F.max(F.struct(*PERIOD))).first()[0] or (None, None)
    return features.where(
        (F.col("year") == F.lit(year)) & (F.col("week") == F.lit(week))
    )


def list_riders_at_risk(
    features: DataFrame, classifier: Classifier, workspace: Workspace
) -> DataFrame:
    """Write `riders_at_risk`: all riders active in the panel's latest week, ranked by score within each city."""

    def rank_riders() -> DataFrame:
        predictions = classifier.classify(filter_latest_week(features))
        scored = materialize(
            predictions.selectExpr(
                *ROW_KEY, "city_id", "score", "predicted = 1 as flagged"
            )
        )
        ranked = with_position(scored, ["city_id"], [F.desc("score"), "rider_key"])
        return ranked.selectExpr(
            *scored.columns, "if(score is null, null, position) as position"
        )

    return workspace.store("riders_at_risk", rank_riders)
