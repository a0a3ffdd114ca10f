"""Study parameters and their default values."""

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any, TypeVar

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class PanelRules:
    """Rules for transforming raw weekly activity into a labelled panel."""

    # Partial weeks, as (year, week) pairs. Like week 0, they cover only the first days of January.
    stub_weeks: tuple[tuple[int, int], ...] = ((2021, 53), (2022, 52))
    # (source tier, canonical tier) pairs.
    merged_tiers: tuple[tuple[int, int], ...] = ((7, 5), (8, 6))
    # Inactivity gaps longer than this are labelled as churn.
    gap_weeks: int = 4
    # (year, week) cutoff. Earlier weeks of the same year are dropped after labelling.
    warm_up_end: tuple[int, int] = (2020, 11)
    # Sentinel value for a weekly change that has no valid baseline.
    undefined_variation: float = 999.0
    # Additional numeric activity columns used as inputs to PCA and the classifiers.
    extra_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the baseline random forest."""

    trees: int = 10
    max_depth: int = 3
    bins: int = 64
    seed: int = 10


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for each boosted tree. The defaults are the tuned values of the final churn model."""

    eta: float = 0.08035985
    max_depth: int = 10
    gamma: float = 1.7749542
    min_child_weight: float = 28
    max_delta_step: float = 6
    subsample: float = 0.98272036
    colsample: float = 0.71051322
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient-boosted churn model."""

    trees: int = 100
    bins: int = 32
    seed: int = 37
    tree: TreeSettings = TreeSettings()


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the random hyperparameter search over `TreeSettings`. Ranges are inclusive."""

    candidates: int = 47
    seed: int = 73
    folds: int = 3
    fold_seed: int = 777
    max_depth: tuple[int, int] = (5, 34)
    min_child_weight: tuple[int, int] = (1, 72)
    max_delta_step: tuple[int, int] = (0, 12)
    eta: tuple[float, float] = (0.01, 0.18)
    gamma: tuple[float, float] = (1.0, 8.0)
    subsample: tuple[float, float] = (0.83, 1.0)
    colsample: tuple[float, float] = (0.83, 1.0)


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings for class balancing, the train/test split and the three churn classifiers."""

    odds_quantile: float = 0.2
    train_share: float = 0.95
    split_seed: int = 777
    logistic_penalty: float = 1.0
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    search: SearchSettings = SearchSettings()


@dataclass(frozen=True)
class PathSettings:
    """Settings for an elastic-net regularisation path. The smallest penalty is `min_ratio` times the largest."""

    l1_ratio: float = 0.9
    min_ratio: float = 0.01
    steps: int = 100
    standardize: bool = True


@dataclass(frozen=True)
class SurvivalSettings:
    """Settings for the survival table and the Cox models."""

    # Covariates are aggregated over the weeks up to and including this tenure.
    early_tenure: int = 2
    # These measures are averaged over those weeks. The others are summed.
    averaged: tuple[str, ...] = ("avg_distance_pickup_to_vendor_m",)
    # Exclude riders whose duration is within this many weeks of the maximum.
    trim_weeks: int = 3
    test_share: float = 0.3
    base_seed: int = 5
    base_path: PathSettings = PathSettings(
        l1_ratio=0.99, min_ratio=0.0001, standardize=False
    )
    tuned_seed: int = 37
    tuned_path: PathSettings = PathSettings()
    folds: int = 5
    fold_seed: int = 0
    last_auc_week: int = 118
    last_curve_week: int = 119
    # Forecast horizons for current riders, in weeks.
    forecast_weeks: tuple[int, ...] = (4, 13, 26, 52)

    @property
    def auc_weeks(self) -> range:
        return range(1, self.last_auc_week + 1)

    @property
    def curve_weeks(self) -> range:
        return range(1, self.last_curve_week + 1)


@dataclass(frozen=True)
class StudySettings:
    """Top-level settings for a study."""

    panel: PanelRules = PanelRules()
    classifiers: ClassifierSettings = ClassifierSettings()
    survival: SurvivalSettings = SurvivalSettings()
    # Restrict survival analysis to the riders left after class balancing. All of them churned, so none is censored.
    survival_of_balanced_riders: bool = False


def apply_overrides(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of `settings` with overrides applied from a nested mapping, such as parsed JSON."""
    unknown_keys = sorted(set(overrides) - set(vars(settings)))
    if unknown_keys:
        raise ValueError(
            f"{type(settings).__name__} has no setting named {', '.join(unknown_keys)}"
        )
    updates = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        updates[name] = (
            apply_overrides(current, value)
            if is_dataclass(current)
            else _lists_to_tuples(value)
        )
    return replace(settings, **updates)


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
