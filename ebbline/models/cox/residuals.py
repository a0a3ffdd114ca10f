"""Proportional hazards test based on scaled Schoenfeld residuals (Grambsch and Therneau 1994).

A churned rider's residual is their covariates minus the expected values for that risk set. If a covariate's effect
is constant, its residuals show no trend over time. Expected values are aggregated per duration, so riders are scanned
twice and never shuffled. All sums use the fit's whitened basis, which keeps them numerically stable under outliers.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numeric import linear_score
from ebbline.models.cox.likelihood import estimate_centers
from ebbline.models.cox.unpenalized import CoxFit
from ebbline.operators.curves import window_from_duration, fit_kaplan_meier
from ebbline.operators.joins import join_lookup
from ebbline.session import create_local_df, get_shuffle_partitions
from ebbline.storage.scratch import materialize

# Chunk size for distributing a duration's tied events across tasks.
_RUN_TERMS = 65_536


def compute_schoenfeld_residuals(
    table: DataFrame, fit: CoxFit, key: str = "rider_key"
) -> DataFrame:
    """Return the key, `duration` and a scaled residual per covariate for each event in the training table.

    Ties use Efron's method. Residuals are null for constant covariates, and for all covariates if the fit failed.
    """
    residuals, events_df = dict.fromkeys(
        fit.covariates, F.lit(None).cast("double")
    ), table.where("event")
    if fit.estimates:
        center = estimate_centers(table, fit.covariates)
        covariance_root = fit.covariance_root
        axes = [f"_axis_{axis}" for axis in range(covariance_root.shape[1])]
        weight = F.exp(
            linear_score(fit.covariates, fit.model.weight / fit.model.spread, center)
        )
        projections = [
            linear_score(fit.covariates, direction, center)
            for direction in covariance_root.T
        ]
        whitened_df = table.withColumns(dict(zip(axes, projections, strict=True)))
        expected_df = materialize(
            _compute_risk_set_means(whitened_df.withColumn("_weight", weight), axes)
        )
        events_df = join_lookup(whitened_df.where("event"), expected_df, ["duration"])
        events_df = events_df.withColumns(
            {axis: F.col(axis) - F.col(f"expected{axis}") for axis in axes}
        )
        scales = dict(
            zip(
                fit.covariates,
                covariance_root * table.where("event").count(),
                strict=True,
            )
        )
        residuals |= {
            name: linear_score(axes, scales[name], np.zeros(len(axes)))
            for name, *_ in fit.estimates
        }
    return events_df.select(
        key, "duration", *[residual.alias(name) for name, residual in residuals.items()]
    )


def check_proportional_hazards(
    table: DataFrame, residuals_df: DataFrame, fit: CoxFit
) -> DataFrame:
    """Return the `slope` over time of each covariate's scaled residuals, with its `z` and two-sided `p_value`.

    `residuals_df` comes from `compute_schoenfeld_residuals`. Time is the Kaplan-Meier estimate of the fraction of
    riders who have churned. Values are null where the fit has no estimate, or if all events have the same duration.
    """
    names = [name for name, *_ in fit.estimates]
    test_results = {}
    if names:
        sums_df = residuals_df.groupBy("duration").agg(
            *[F.sum(name).alias(name) for name in names]
        )
        # Safe to collect: one row per duration with events, bounded by the length of the observation period.
        rows = (
            sums_df.join(fit_kaplan_meier(table), "duration")
            .selectExpr("events", "1 - survival", *names)
            .collect()
        )
        event_counts, time, *residual_sums = np.array(sorted(rows), float).T
        centered_time = time - event_counts @ time / event_counts.sum()
        for (name, _, std_error), sums in (
            zip(fit.estimates, residual_sums, strict=True) if len(rows) > 1 else ()
        ):
            slope = centered_time @ sums / (event_counts @ centered_time**2)
            z = (
                slope
                * math.sqrt(event_counts @ centered_time**2 / event_counts.sum())
                / std_error
            )
            test_results[name] = slope, z, math.erfc(abs(z) / math.sqrt(2))
    result_rows = [
        (name, *test_results.get(name, (None, None, None))) for name in fit.covariates
    ]
    return create_local_df(
        table.sparkSession,
        result_rows,
        "covariate string, slope double, z double, p_value double",
    )


def _compute_risk_set_means(riders: DataFrame, axes: list[str]) -> DataFrame:
    """For each duration with events, average each axis's weighted mean over the Efron risk sets of its tied events."""
    terms = {"": "_weight", **{axis: f"_weight * {axis}" for axis in axes}}
    sums_df = riders.groupBy("duration").agg(
        F.count_if("event").alias("events"),
        *[
            F.expr(f"sum(if(event, {term}, 0)) as tied{name}")
            for name, term in terms.items()
        ],
        *[
            F.expr(f"sum(if(event, 0, {term})) as censored{name}")
            for name, term in terms.items()
        ],
    )
    window = window_from_duration([]).rowsBetween(Window.unboundedPreceding, -1)
    tail_sums = {
        name: F.coalesce(
            F.expr(f"sum(tied{name} + censored{name})").over(window), F.lit(0)
        )
        for name in terms
    }
    survivor_sums = {
        f"others{name}": F.col(f"censored{name}") + tail_sums[name] for name in terms
    }
    sums_df = materialize(sums_df.withColumns(survivor_sums).where("events > 0"))

    # At the k-th tied event from the end, a fraction k / events of the tied weight is still at risk.
    chunks_df = sums_df.selectExpr(
        "*", f"explode(sequence(1, events, {_RUN_TERMS})) as first"
    )
    ranks = f"explode(sequence(first, least(first + {_RUN_TERMS - 1}, events))) as k"
    ties_df = chunks_df.repartition(
        get_shuffle_partitions(riders.sparkSession), "duration", "first"
    ).selectExpr("*", ranks)
    factors_df = ties_df.groupBy("duration").agg(
        F.expr("avg(try_divide(1, others + tied * k / events)) as of_others"),
        F.expr("avg(try_divide(k / events, others + tied * k / events)) as of_tied"),
    )
    mean_exprs = [
        f"of_others * others{axis} + of_tied * tied{axis} as expected{axis}"
        for axis in axes
    ]
    return sums_df.join(factors_df, "duration").selectExpr("duration", *mean_exprs)
