"""Standardization, min-max scaling and principal component analysis (PCA).

Uses plain expressions because MLlib's scalers use the sample standard deviation and map constant columns to 0.5.
Fitting is separate from transforming: fit on the training rows only to avoid leaking test data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numeric import linear_score
from ebbline.session import run_concurrently, create_local_df

_STATISTICS_TEMPLATE = "array(avg({0}), stddev_pop({0}), min({0}), max({0}))"
# Whole-stage codegen fuses a scan and an aggregation only up to 100 buffer fields. Each column uses 7.
_COLUMNS_PER_JOB = 14


@dataclass(frozen=True)
class Scaling:
    """Numeric column statistics. `deviation` is the population standard deviation, exactly 0 for a constant column."""

    columns: tuple[str, ...]
    rows: int
    mean: np.ndarray
    deviation: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the scaling statistics, scanning each column once."""

        def compute_statistics(names: Sequence[str]) -> Row:
            return df.selectExpr(
                "count(*)",
                *[_STATISTICS_TEMPLATE.format(f"double(`{name}`)") for name in names],
            ).first()

        batches = [
            columns[start : start + _COLUMNS_PER_JOB]
            for start in range(0, len(columns), _COLUMNS_PER_JOB)
        ]
        batch_stats = run_concurrently(
            df.sparkSession, [partial(compute_statistics, batch) for batch in batches]
        )
        return cls._of(
            columns,
            batch_stats[0][0],
            [values for row in batch_stats for values in row[1:]],
        )

    @classmethod
    def fit_by(
        cls, df: DataFrame, columns: Sequence[str], by: str
    ) -> dict[object, "Scaling"]:
        """Fit one `Scaling` per group in a single pass. Intended for a small number of groups, such as folds."""
        stat_exprs = [
            F.expr(_STATISTICS_TEMPLATE.format(f"double(`{name}`)")) for name in columns
        ]
        group_stats = df.groupBy(by).agg(F.count("*"), *stat_exprs).collect()
        return {
            group: cls._of(columns, row_count, values)
            for group, row_count, *values in sorted(group_stats)
        }

    @classmethod
    def pooled(cls, columns: Sequence[str], scalings: Sequence["Scaling"]) -> "Scaling":
        """Pool statistics fitted on separate subsets into one `Scaling` for their combined rows."""
        if not scalings:
            return cls._of(columns, 0, np.zeros((len(columns), 4)))
        row_counts = [scaling.rows for scaling in scalings]
        mean = np.average([scaling.mean for scaling in scalings], 0, row_counts)
        variance = np.average(
            [scaling.deviation**2 + (scaling.mean - mean) ** 2 for scaling in scalings],
            0,
            row_counts,
        )
        min_max = np.min([scaling.minimum for scaling in scalings], 0), np.max(
            [scaling.maximum for scaling in scalings], 0
        )
        return cls._of(
            columns,
            sum(row_counts),
            np.column_stack([mean, np.sqrt(variance), *min_max]),
        )

    @classmethod
    def _of(
        cls,
        columns: Sequence[str],
        row_count: int,
        statistics: Sequence[Sequence[float]],
    ) -> "Scaling":
        mean, stddev, minimum, maximum = np.nan_to_num(
            np.array(statistics, dtype=float).T
        )
        return cls(
            tuple(columns),
            row_count,
            mean,
            np.where(maximum > minimum, stddev, 0.0),
            minimum,
            maximum,
        )

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocal of each column's standard deviation, or 0 for a constant column."""
        return np.divide(
            1.0,
            self.deviation,
            out=np.zeros_like(self.deviation),
            where=self.deviation > 0,
        )

    def standardize(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Add columns scaled to zero mean and unit variance. `outputs` maps output names to source columns."""
        return self._rescale(df, outputs, self.mean, self.deviation)

    def minmax(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Add columns with the fitted range scaled to [0, 1]. `outputs` maps output names to source columns."""
        return self._rescale(df, outputs, self.minimum, self.maximum - self.minimum)

    def _rescale(
        self,
        df: DataFrame,
        outputs: Mapping[str, str],
        offsets: np.ndarray,
        scales: np.ndarray,
    ) -> DataFrame:
        scaled_exprs = {
            name: (
                f"(`{name}` - double('{offset}')) / double('{scale}')"
                if scale > 0
                else "double(0)"
            )
            for name, offset, scale in zip(self.columns, offsets, scales, strict=True)
        }
        return df.withColumns(
            {output: F.expr(scaled_exprs[source]) for output, source in outputs.items()}
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA of standardized columns. Each row of `loadings` is a leading eigenvector of their covariance matrix."""

    scaling: Scaling
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, scaling: Scaling, num_components: int = 3
    ) -> "PrincipalComponents":
        """Fit PCA from a Gram matrix computed in one pass. Each component's largest-magnitude loading is made positive."""
        num_features = len(scaling.columns)
        upper_indices = np.triu_indices(num_features)
        scaled_df = scaling.standardize(
            df, {f"_z{index}": name for index, name in enumerate(scaling.columns)}
        )
        gram_matrix = np.zeros((num_features, num_features))
        gram_matrix[upper_indices] = scaled_df.selectExpr(
            *[f"coalesce(sum(_z{i} * _z{j}), 0)" for i, j in zip(*upper_indices)]
        ).first()
        if not gram_matrix.any():
            return cls(
                scaling,
                np.zeros((num_components, num_features)),
                np.zeros(num_components),
            )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="U")
        loadings = eigenvectors.T[::-1][:num_components]
        largest_loadings = loadings[
            np.arange(num_components), np.abs(loadings).argmax(axis=1)
        ]
        variance_shares = eigenvalues[::-1][:num_components].clip(min=0) / np.trace(
            gram_matrix
        )
        return cls(
            scaling, loadings * np.sign(largest_loadings)[:, None], variance_shares
        )

    def project(self, df: DataFrame, outputs: Sequence[str]) -> DataFrame:
        """Project rows onto the principal components, adding one score column per component."""
        weights = self.loadings * self.scaling.inverse_deviation
        scores = [
            linear_score(self.scaling.columns, row, self.scaling.mean)
            for row in weights
        ]
        return df.withColumns(dict(zip(outputs, scores, strict=True)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted model to a DataFrame with one row per input column."""
        scaling = self.scaling
        statistics = np.column_stack(
            [scaling.mean, scaling.deviation, scaling.minimum, scaling.maximum]
        )
        rows = [
            (
                position,
                name,
                scaling.rows,
                *statistics[position],
                self.loadings[:, position],
                self.variance_shares,
            )
            for position, name in enumerate(scaling.columns)
        ]
        ddl = (
            "position int, feature string, n_rows bigint, mean double, deviation double, minimum double,"
            " maximum double, loadings array<double>, variance_shares array<double>"
        )
        return create_local_df(spark, rows, ddl)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "PrincipalComponents":
        """Restore a fitted model from the output of `to_frame`."""
        _, columns, row_counts, *statistics, loadings, variance_shares = zip(
            *sorted(model_df.collect())
        )
        return cls(
            Scaling(columns, row_counts[0], *map(np.array, statistics)),
            np.array(loadings).T,
            np.array(variance_shares[0]),
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return loadings and explained variance ratios, with one row per component and feature."""
        rows = [
            (component, feature, loading, variance_share, self.variance_shares.sum())
            for component, (loadings, variance_share) in enumerate(
                zip(self.loadings, self.variance_shares), start=1
            )
            for feature, loading in zip(self.scaling.columns, loadings)
        ]
        ddl = "component int, feature string, loading double, variance_share double, total_share double"
        return create_local_df(spark, rows, ddl)
