"""Manually specified hazard models (score cards), stored as one row per card and term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import is_finite
from ebbline.operators.concordance import as_bigint, concordance_index
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import with_position
from ebbline.storage.scratch import materialize


def apply_score_cards(
    df: DataFrame, cards: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Score each row with every card, adding `model` and `risk`: the sum of weight * (value - center) / spread.

    Terms with an unknown covariate, zero spread or a non-finite parameter are ignored.
    """
    flagged_cards = cards.withColumn(
        "usable",
        is_finite("weight")
        & is_finite("center")
        & is_finite("spread")
        & (F.col("spread") != 0),
    )
    # Pivot to one row per card. Unused covariates get defaults that contribute zero risk.
    term_exprs = [
        F.expr(
            f"coalesce(max(if(usable and feature = '{name}', {param}, null)), {default}) as _{param}_{name}"
        )
        for name in covariates
        for param, default in (("weight", 0), ("center", 0), ("spread", 1))
    ]
    indexed_cards = materialize(
        with_position(flagged_cards.groupBy("model").agg(*term_exprs), [], ["model"])
    )
    risk_expr = " + ".join(
        f"_weight_{name} * ({name} - _center_{name}) / _spread_{name}"
        for name in covariates
    )
    exploded_df = df.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.lit(indexed_cards.count())))
    )
    return join_lookup(exploded_df, indexed_cards, ["position"]).selectExpr(
        "model", *df.columns, f"{risk_expr} as risk"
    )


def rank_score_cards(risks: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per score card, ranked by descending concordance index."""
    comparable_pairs = as_bigint("comparable").alias("comparable")
    concordance_df = concordance_index(risks, ["model"]).select(
        "model", "riders", comparable_pairs, "concordance"
    )
    card_metrics = (
        cards.select("model")
        .distinct()
        .join(materialize(concordance_df), "model", "left")
    )
    ranked_df = with_position(
        card_metrics, [], [F.desc_nulls_last("concordance"), "model"]
    )
    return ranked_df.selectExpr(
        "model",
        "coalesce(riders, 0) as riders",
        "coalesce(comparable, 0) as comparable",
        "concordance",
        "int(position) as position",
    )
