"""Minimum covariance determinant (MCD) estimation for any number of nested groups, in pure Spark SQL.

A group's estimate is the mean and covariance of its support: the half of its points whose covariance has the
smallest determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two initial
estimates, the classical one and a spherical one centred on the medians, and then reweighted. Measurement noise is
added to each variance, which keeps the estimate defined when most points are identical, as in the regularised MCD
of Boudt et al. (2020).

Every group is fitted regardless of size, then shrunk towards its parent group's estimate as under a
normal-inverse-Wishart prior, so the weight of its own points grows smoothly with their number.

Points are not shuffled. Each step is one scan that aggregates moments by group and narrow distance bucket, so
a group of any size emits a bounded number of rows.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup, measure_size_bytes, union_by_name
from ebbline.storage.scratch import materialize

# Squared distances are bucketed to within 1%. Points tied in the support's boundary bucket get equal fractional weights.
SHELLS_PER_LOG = 100
# A run has converged when a C-step lowers its log determinant by less than this.
TOLERANCE = 0.01
REWEIGHTING_COVERAGE = 0.975
# Prior weights of the parent group's mean and covariance, as pseudo-counts of points.
MEAN_PRIOR, COVARIANCE_PRIOR = 2, 100


class RobustCovariance:
    """MCD estimator over the columns in `noise`, which maps each column to its measurement standard deviation.

    An estimate is a row with the arrays `mean` and `scatter` (the covariance excluding that noise, in row-major order).
    """

    def __init__(self, noise: Mapping[str, float]):
        self.names = list(noise)
        self.noise = list(noise.values())
        self.size = len(noise)
        self.axes = range(self.size)
        self.pairs = list(combinations_with_replacement(self.axes, 2))
        # SQL expressions for the moments aggregated into the `sums` array.
        self.moments = [
            "1D",
            *self.names,
            *(f"{self.names[i]} * {self.names[j]}" for i, j in self.pairs),
        ]

    def fit(self, points: DataFrame, *group_cols: str) -> DataFrame:
        """Return one estimate per value of the last of `group_cols`. Each column subdivides the previous one.

        `points` is scanned once per step and must not contain nulls.
        """
        group_ids = F.array(
            *[
                F.xxhash64(F.lit(level), group_col)
                for level, group_col in enumerate(group_cols)
            ]
        )
        members = points.select(F.explode(group_ids).alias("circle"), *self.names)
        levels = (
            points.select(*group_cols)
            .distinct()
            .select("*", F.posexplode(group_ids).alias("level", "circle"))
        )
        name = F.when(
            F.col("level") == len(group_cols) - 1, F.col(group_cols[-1])
        ).alias("name")
        parent = F.get(group_ids, F.col("level") - 1).alias("parent")
        hierarchy = materialize(
            levels.select("level", "circle", name, parent).distinct()
        )

        raw_estimates = self._shrunk(
            self._best_halves(members), hierarchy, len(group_cols), 0.5
        )
        joined = join_lookup(
            members,
            materialize(self._inverted(union_by_name(*raw_estimates).drop("name"))),
            ["circle"],
        )
        inliers = joined.where(
            self._squared_distance()
            <= chi_square_quantile(REWEIGHTING_COVERAGE, self.size)
        )
        moment_sums = inliers.groupBy("circle").agg(_sums(self.moments))
        *_, estimates = self._shrunk(
            moment_sums, hierarchy, len(group_cols), REWEIGHTING_COVERAGE
        )
        return materialize(
            estimates.select(F.col("name").alias(group_cols[-1]), "mean", "scatter")
        )

    def with_squared_distance(
        self, df: DataFrame, point_variances: Sequence[str] = ()
    ) -> DataFrame:
        """Add `squared_distance`, the squared Mahalanobis distance of each point from the estimate in the same row.

        `point_variances` are SQL expressions for per-point measurement variances, used where they exceed the default noise.
        """
        keep_cols = [name for name in df.columns if name not in ("mean", "scatter")]
        # Border the covariance with the offset. Gaussian elimination leaves the negated squared distance in the corner.
        border = self.size
        variances = point_variances or [0] * self.size
        cells = {(i, j): f"scatter[{i * self.size + j}]" for i, j in self.pairs} | {
            (border, border): "0D"
        }
        cells |= {
            (i, i): f"{cells[i, i]} + greatest({self.noise[i] ** 2}D, {variances[i]})"
            for i in self.axes
        }
        cells |= {(i, border): f"{self.names[i]} - mean[{i}]" for i in self.axes}
        for k in self.axes:
            df = df.selectExpr(
                *keep_cols,
                *(f"{value} as cell_{i}_{j}" for (i, j), value in cells.items()),
            )
            cells = {
                (i, j): f"cell_{i}_{j} - cell_{k}_{i} * cell_{k}_{j} / cell_{k}_{k}"
                for i, j in cells
                if i > k
            }
        return df.selectExpr(
            *keep_cols, f"-({cells[border, border]}) as squared_distance"
        )

    def _best_halves(self, members: DataFrame) -> DataFrame:
        """Return the moment sums of the support with the smallest determinant for each group (`circle`)."""
        active = materialize(self._starts(members))
        iterations = []
        size_bytes = measure_size_bytes(active)
        while not (iterations and active.isEmpty()):
            iterations.append(
                materialize(
                    self._concentrate(
                        join_lookup(
                            members, active, ["circle"], lookup_bytes=size_bytes
                        )
                    )
                )
            )
            active = (
                iterations[-1]
                .where(F.col("log_det") < F.col("before") - TOLERANCE)
                .select(*active.columns)
            )
        return (
            union_by_name(*iterations)
            .groupBy("circle")
            .agg(F.expr("min(struct(log_det, sums)).sums as sums"))
        )

    def _starts(self, members: DataFrame) -> DataFrame:
        # Round to a tenth of the noise to bound the number of distinct values that the median has to buffer.
        steps = {
            name: f"{noise / 10}D"
            for name, noise in zip(self.names, self.noise, strict=True)
        }
        medians = _array_sql(
            f"median(rint({name} / {step})) * {step}" for name, step in steps.items()
        )
        group_stats = members.groupBy("circle").agg(
            _sums(self.moments), F.expr(medians).alias("medians")
        )
        noise_precision = _array_sql(
            f"{(i == j) / self.noise[i] ** 2}D" for i in self.axes for j in self.axes
        )
        initial_sql = f"inline(arrays_zip(array(0, 1), array(mean, medians), array(inverse, {noise_precision})))"
        classical = self._inverted(self._estimate(group_stats))
        return classical.selectExpr(
            "circle",
            f"{initial_sql} as (start, mean, inverse)",
            "double('inf') as log_det",
        )

    def _concentrate(self, df: DataFrame) -> DataFrame:
        """Run one C-step: return the sums and inverted estimate of the half of each group nearest its current estimate."""
        bucket = F.floor(F.log(self._squared_distance() + 1e-3) * SHELLS_PER_LOG).alias(
            "shell"
        )
        buckets = df.groupBy("circle", "start", bucket).agg(
            _sums(self.moments), F.max("log_det").alias("before")
        )
        window = Window.partitionBy("circle", "start")
        count = F.col("sums")[0]
        support_size = F.ceil(F.sum(count).over(window) / 2)
        n_closer = F.sum(count).over(window.orderBy("shell")) - count
        support = buckets.withColumn(
            "share", F.least((support_size - n_closer) / count, F.lit(1.0))
        ).where("share > 0")
        weighted_sums = _sums(f"share * sums[{i}]" for i in range(len(self.moments)))
        moment_sums = support.groupBy("circle", "start").agg(
            weighted_sums, F.max("before").alias("before")
        )
        return self._inverted(self._estimate(moment_sums))

    def _shrunk(
        self,
        moment_sums: DataFrame,
        hierarchy: DataFrame,
        n_levels: int,
        coverage: float,
    ) -> list[DataFrame]:
        """Return shrinkage estimates per level, given sums over the innermost `coverage` fraction of each group."""
        # Consistency factor: the ratio of a normal distribution's covariance to that of its innermost points.
        scale = coverage / chi_square_probability(
            chi_square_quantile(coverage, self.size), self.size + 2
        )
        sums = F.coalesce("sums", F.array_repeat(F.lit(0.0), len(self.moments)))
        unpooled = materialize(
            self._estimate(
                hierarchy.join(moment_sums, "circle", "left").withColumn("sums", sums),
                scale,
            )
        )

        weight = f"sums[0] / (sums[0] + {MEAN_PRIOR})"
        offset = "(mean[{0}] - wider_mean[{0}])".format
        shift_term = f"{MEAN_PRIOR} * {weight} * {offset(f'k div {self.size}')} * {offset(f'k % {self.size}')}"
        pooled = f"(sums[0] * own + {COVARIANCE_PRIOR} * wider_scatter[k] + {shift_term}) / (sums[0] + {COVARIANCE_PRIOR})"
        mean = f"transform(wider_mean, (wider, k) -> wider + {weight} * {offset('k')}) as mean"
        scatter = f"transform(scatter, (own, k) -> {pooled}) as scatter"
        estimates = [
            unpooled.where("level = 0").select("circle", "name", "mean", "scatter")
        ]
        for level in range(1, n_levels):
            parents = (
                estimates[-1].drop("name").toDF("parent", "wider_mean", "wider_scatter")
            )
            with_parent = unpooled.where(F.col("level") == level).join(
                parents, "parent"
            )
            estimates.append(with_parent.selectExpr("circle", "name", mean, scatter))
        return estimates

    def _estimate(self, moment_sums: DataFrame, scale: float = 1.0) -> DataFrame:
        indices = [
            1 + self.size + self.pairs.index((min(i, j), max(i, j)))
            for i in self.axes
            for j in self.axes
        ]
        centred = f"sums[place] / greatest(sums[0], 1) - mean[k div {self.size}] * mean[k % {self.size}]"
        mean = f"transform(slice(sums, 2, {self.size}), total -> total / greatest(sums[0], 1)) as mean"
        scatter = f"transform({_array_sql(indices)}, (place, k) -> {scale}D * ({centred})) as scatter"
        return moment_sums.selectExpr("*", mean).selectExpr("*", scatter)

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Replace `scatter` with the `inverse` and `log_det` of the scatter plus noise, using the sweep operator."""
        size = self.size
        row = f"(k div {self.size})"
        column = f"(k % {self.size})"
        pivot = f"state.cells[axis * {size + 1}]"
        swept_cell = f"""
            case when {row} = axis and {column} = axis then -1 / {pivot}
                 when {row} = axis or {column} = axis then cell / {pivot}
                 else cell - state.cells[{row} * {size} + axis] * state.cells[axis * {size} + {column}] / {pivot} end"""
        noise = _array_sql(
            f"{(i == j) * self.noise[i] ** 2}D" for i in self.axes for j in self.axes
        )
        initial = f"struct(zip_with(scatter, {noise}, (cell, added) -> cell + added) as cells, 0D as log_det)"
        step = f"struct(transform(state.cells, (cell, k) -> {swept_cell}), state.log_det + ln({pivot}))"
        swept = estimates.selectExpr(
            "*",
            f"aggregate({_array_sql(self.axes)}, {initial}, (state, axis) -> {step}) as swept",
        )
        inverse = F.transform("swept.cells", lambda cell: -cell)
        return swept.withColumns(
            {"inverse": inverse, "log_det": F.col("swept.log_det")}
        ).drop("scatter", "swept")

    def _squared_distance(self) -> Column:
        offset = [f"({name} - mean[{i}])" for i, name in enumerate(self.names)]
        terms = (
            f"{1 + (i != j)} * inverse[{i * self.size + j}] * {offset[i]} * {offset[j]}"
            for i, j in self.pairs
        )
        return F.expr(" + ".join(terms))


def _array_sql(elements: Iterable) -> str:
    return f"array({', '.join(map(str, elements))})"


def _sums(expressions: Iterable[str]) -> Column:
    return F.expr(_array_sql(f"sum({expression})" for expression in expressions)).alias(
        "sums"
    )


def chi_square_probability(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at a positive `value`."""
    half = value / 2
    shapes = (shape / 2 for shape in range(dof % 2, dof, 2))
    terms = (
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )
    return (math.erf(math.sqrt(half)) if dof % 2 else 1.0) - sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_probability` by bisection."""
    low, high = 0.0, 10.0 * dof + 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_probability(middle, dof) < probability
            else (low, middle)
        )
    return high
