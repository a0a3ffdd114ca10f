"""A fitted Cox model."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numeric import linear_score
from ebbline.session import create_local_df


@dataclass(frozen=True)
class CoxModel:
    """Scores risk as the sum of weight * (value - center) / spread. Has no terms if it could not be fitted."""

    covariates: tuple[str, ...] = ()
    center: np.ndarray | tuple = ()
    spread: np.ndarray | tuple = ()
    weight: np.ndarray | tuple = ()

    def transform(self, table: DataFrame) -> DataFrame:
        """Add `risk`, the log relative hazard: higher means earlier churn. It is null if the model is unfitted."""
        if not self.covariates:
            return table.withColumn("risk", F.lit(None).cast("double"))
        return table.withColumn(
            "risk",
            linear_score(
                self.covariates, np.divide(self.weight, self.spread), self.center
            ),
        )

    def to_score_card(self, spark: SparkSession, name: str) -> DataFrame:
        """Export the model in the format that `apply_score_cards` reads."""
        rows = [
            (name, *term)
            for term in zip(
                self.covariates, self.center, self.spread, self.weight, strict=True
            )
        ]
        return create_local_df(
            spark,
            rows,
            "model string, feature string, center double, spread double, weight double",
        )

    @classmethod
    def from_score_card(cls, score_card_df: DataFrame) -> "CoxModel":
        return cls(
            *zip(
                *sorted(
                    score_card_df.select(
                        "feature", "center", "spread", "weight"
                    ).collect()
                )
            )
        )
