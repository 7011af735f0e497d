"""Per-group robust Mahalanobis distances using the minimum covariance determinant (MCD), in pure Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows with the smallest
covariance determinant. It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen
(1999) from two deterministic initial estimates, then refitted on all inliers. As in Boudt, Rousseeuw,
Vanduffel and Verdonck (2020), it is regularized just enough to bound its condition number.

All groups are fitted together, without sampling. Each step aggregates a task's rows into moments per
narrow distance bucket, so no task has to hold a whole group and the models stay in a DataFrame.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crmweave.functions.sql import array_of, literal, quoted, struct_of
from crmweave.llm.documents import broadcast_or_salted_join
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.sources.storage import (
    free_materialized,
    materialize,
    materialize_measured,
)

logger = logging.getLogger(__name__)

# Log-scale buckets of squared distance, each about 3% wide.
_DISTANCE_BUCKET = "floor(32 * ln(distance + 1e-6))"

# The final estimate uses the rows whose squared distance from the raw fit is within this chi-square quantile.
REFIT_QUANTILE = 0.999

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(value) + 200)
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) for ``probability``, using bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _build_group_key(group_cols: Sequence[str]) -> str:
    """Build a SQL expression for a null-safe hash key over the grouping columns."""
    values = array_of(
        ["''", *(f"CAST({quoted(name)} AS string)" for name in group_cols)]
    )
    return f"xxhash64(to_json({values}))"


@dataclass(frozen=True)
class CovarianceFit:
    """Regularized MCD estimator and its settings.

    ``floors`` maps each feature column to its minimum standard deviation. A smaller fitted value, such as
    that of a mostly zero feature, is raised to the floor. Larger values are unchanged.
    ``support`` is the fraction of a group assumed to be inliers, and ``false_alarm_rate`` is the probability that
    normally distributed data exceed ``limit``. ``max_condition`` bounds the correlation matrix's condition number.

    A group of n rows is shrunk toward its parent group: its own mean has weight n^2 / (n^2 + ``prior_rows``^2).
    Its covariance has ``own_spread`` times that weight, so a group dominated by one template still accepts other rows.
    """

    floors: Mapping[str, float]
    support: float = 0.6
    false_alarm_rate: float = 1e-6
    max_condition: float = 500.0
    prior_rows: float = 12.0
    own_spread: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.floors.values()) <= 0:
            raise ValueError(
                "support must be at least 0.5 and below 1, and every floor positive"
            )

    @property
    def limit(self) -> float:
        """The squared distance threshold above which a row is an outlier."""
        return chi_square_quantile(1 - self.false_alarm_rate, len(self.floors))

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _factored(self, models: DataFrame) -> DataFrame:
        """Regularize the covariances ``c``, replace them with their Cholesky factor ``l``, and add ``log_det``."""
        floors = list(self.floors.values())
        cholesky_exprs = []
        ridge = literal(1 + len(floors) / (self.max_condition - 1))
        for i, j in self._cells:
            cross_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            variance = f"greatest({ridge} * c{i}_{i}, {literal(floors[i] ** 2)})"
            expr = (
                f"sqrt({variance}{cross_terms})"
                if i == j
                else f"(c{i}_{j}{cross_terms}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{expr} AS l{i}_{j}")
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return models.selectExpr("*", *cholesky_exprs, f"{log_det} AS log_det").drop(
            *(f"c{i}_{j}" for i, j in self._cells)
        )

    def _with_distance(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` of point ``x`` from mean ``m``, using forward substitution."""
        whitened = (
            f"(x{i} - m{i}{''.join(f' - l{i}_{k} * z{k}' for k in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        )
        return df.selectExpr(
            "*",
            *whitened,
            " + ".join(f"z{i} * z{i}" for i in self._axes) + " AS distance",
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial models per scope: one from medians and IQRs, one from the mean and covariance."""
        summary = aggregate(
            points,
            ["scope"],
            **{
                f"q{i}": f"percentile_approx(x{i}, array(0.25, 0.5, 0.75), 1000)"
                for i in self._axes
            },
            **{f"mean{i}": f"avg(x{i})" for i in self._axes},
            **{f"product{i}_{j}": f"avg(x{i} * x{j})" for i, j in self._cells},
        )
        robust_init = struct_of(
            start="0",
            **{f"m{i}": f"q{i}[1]" for i in self._axes},
            **{
                f"c{i}_{j}": (
                    f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0D"
                )
                for i, j in self._cells
            },
        )
        empirical_init = struct_of(
            start="1",
            **{f"m{i}": f"mean{i}" for i in self._axes},
            **{
                f"c{i}_{j}": f"product{i}_{j} - mean{i} * mean{j}"
                for i, j in self._cells
            },
        )
        return self._factored(
            summary.selectExpr(
                "scope", f"inline(array({robust_init}, {empirical_init}))"
            )
        )

    def _concentrate(self, scored: DataFrame) -> DataFrame:
        """Run one C-step: refit each model on its nearest rows. The bucket at the cutoff gets a partial weight."""
        sums = {f"s{i}": f"sum(x{i})" for i in self._axes} | {
            f"s{i}_{j}": f"sum(x{i} * x{j})" for i, j in self._cells
        }
        buckets = aggregate(
            with_columns(scored, band=_DISTANCE_BUCKET),
            ["scope", "start", "log_det", "band"],
            n="count(*)",
            **sums,
        )
        window = "PARTITION BY scope, start"
        ranked = with_columns(
            buckets,
            size=f"sum(n) OVER ({window})",
            nearer=f"sum(n) OVER ({window} ORDER BY band) - n",
        )
        weighted = with_columns(
            ranked,
            share=f"greatest(0, least(1, (ceil({self.support} * size) - nearer) / n))",
        )
        moments = aggregate(
            weighted,
            ["scope", "start", "log_det", "size"],
            **{name: f"sum(share * {name}) / sum(share * n)" for name in sums},
        )
        # Consistency correction: trimming shrinks the covariance of normal data by a known factor.
        dof = len(self.floors)
        correction = literal(
            self.support
            / chi_square_cdf(chi_square_quantile(self.support, dof), dof + 2)
        )
        means = {f"m{i}": f"s{i}" for i in self._axes}
        covariances = {
            f"c{i}_{j}": f"{correction} * (s{i}_{j} - s{i} * s{j})"
            for i, j in self._cells
        }
        return self._factored(
            select_columns(
                moments,
                "scope",
                "start",
                "size",
                previous="log_det",
                **means,
                **covariances,
            )
        )

    def _fit(self, points: DataFrame) -> tuple[DataFrame, int]:
        """Return the model with the smallest determinant per scope, and an upper bound on the model count."""
        models, (num_models,) = materialize_measured(
            self._starts(points), models="count(*)"
        )
        for _ in range(self.max_steps):
            previous = models
            updated = self._concentrate(
                self._with_distance(
                    broadcast_or_salted_join(
                        points, previous, "scope", num_models, "identity"
                    )
                )
            )
            models, (improvement,) = materialize_measured(
                updated, change="coalesce(max(previous - log_det), 0)"
            )
            free_materialized(previous)
            if improvement < self.tolerance:
                break
        else:
            logger.warning(
                "the covariance fit was still improving after %d steps", self.max_steps
            )
        best = aggregate(
            models,
            ["scope"],
            model="min_by(struct(* EXCEPT (scope)), struct(log_det, start))",
        )
        return materialize(best.selectExpr("scope", "model.*")), num_models

    def _reweighted(self, scored: DataFrame) -> DataFrame:
        """Return each scope's ``size`` and the mean and covariance of its inliers."""
        cutoff = literal(chi_square_quantile(REFIT_QUANTILE, len(self.floors)))

        def inlier_mean(expr: str) -> str:
            return f"avg(IF(distance <= {cutoff}, {expr}, NULL))"

        means = {f"m{i}": inlier_mean(f"x{i}") for i in self._axes}
        covariances = {
            f"c{i}_{j}": f"{inlier_mean(f'x{i} * x{j}')} - {means[f'm{i}']} * {means[f'm{j}']}"
            for i, j in self._cells
        }
        return aggregate(
            scored, ["scope"], size="count(*)", own=struct_of(**means, **covariances)
        )

    def _blended(
        self, hierarchy: DataFrame, models: DataFrame, num_models: int, num_levels: int
    ) -> DataFrame:
        """Build each leaf group's model by hierarchical shrinkage over its ``scopes``, from coarsest to finest."""
        mean_weight = (
            f"pow(size, 2) / (pow(size, 2) + {literal(float(self.prior_rows) ** 2)})"
        )
        weights = {f"m{i}": mean_weight for i in self._axes}
        weights |= {
            f"c{i}_{j}": f"{literal(float(self.own_spread))} * {mean_weight}"
            for i, j in self._cells
        }
        blended = hierarchy
        for depth in range(num_levels):
            joined = broadcast_or_salted_join(
                with_columns(blended, scope=f"scopes[{depth}]"),
                models,
                "scope",
                num_models,
                "scopes",
            )
            shrunk = {
                name: f"{name} + {weight} * (own.{name} - {name})"
                for name, weight in weights.items()
            }
            blended = select_columns(
                joined,
                "scopes",
                "scope",
                **(shrunk if depth else {name: f"own.{name}" for name in weights}),
            )
        return self._factored(blended.drop("scopes"))

    def distances(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        fit_condition: str = "true",
        salt_expr: str = "xxhash64(*)",
        dedup_key: str = "xxhash64(*)",
    ) -> DataFrame:
        """Add each row's squared robust Mahalanobis ``distance`` from its group.

        ``group_cols`` are ordered from coarsest to finest. Only rows matching ``fit_condition`` are fitted
        and scored, and their features must be non-null; other rows get a null distance. ``salt_expr`` is a SQL
        expression that varies within a group, used to spread large groups across tasks. For fitting, each group
        is deduplicated on its features and ``dedup_key``, so duplicates cannot shrink the covariance.
        """
        scopes = [
            _build_group_key(group_cols[:depth]) for depth in range(len(group_cols) + 1)
        ]
        features = {
            f"x{i}": f"CAST({quoted(name)} AS double)"
            for i, name in enumerate(self.floors)
        }
        deduplicated = materialize(
            select_columns(
                df.filter(fit_condition),
                identity=dedup_key,
                scopes=array_of(scopes),
                **features,
            ).distinct()
        )
        points = select_columns(
            deduplicated, "identity", *features, scope="explode(scopes)"
        )
        raw_models, num_models = self._fit(points)
        raw_scored = self._with_distance(
            broadcast_or_salted_join(
                points, raw_models, "scope", num_models, "identity"
            )
        )
        reweighted = materialize(self._reweighted(raw_scored))
        models = materialize(
            self._blended(
                select_columns(deduplicated, "scopes").distinct(),
                reweighted,
                num_models,
                len(scopes),
            )
        )
        free_materialized(deduplicated, raw_models, reweighted)

        keyed = select_columns(
            df.filter(fit_condition),
            row="struct(*)",
            identity=salt_expr,
            scope=scopes[-1],
            **features,
        )
        scored = self._with_distance(
            broadcast_or_salted_join(keyed, models, "scope", num_models, "identity")
        )
        unscored = df.filter(f"({fit_condition}) IS NOT TRUE")
        return scored.selectExpr("row.*", "distance").unionByName(
            unscored, allowMissingColumns=True
        )
