"""Ordinary least squares with an intercept and no regularisation.

Each fit reduces the rows to a small summary in one pass, then solves it exactly. This includes
collinear features, where MLlib falls back to an iterative solver. Tables and streams are reduced
to a QR factor. Per-group fits use covariances from built-in aggregates, and are solved only for
well-conditioned groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import (
    as_double_sql,
    column,
    double_array,
    double_literal_sql,
)
from tablemill.functions.missing import all_finite
from tablemill.operators.least_squares import Factored
from tablemill.operators.prepare import validate_regression_columns, filter_usable_rows

# Minimum determinant of the feature correlation matrix for a fit to count as well-conditioned.
MIN_DETERMINANT = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and coefficients on the original feature scale."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float

    def prediction(self) -> Column:
        """Build the prediction column, which is null if any feature is null, NaN or infinite."""
        terms = (
            f"{double_literal_sql(coefficient)} * {as_double_sql(name)}"
            for name, coefficient in zip(self.features, self.coefficients)
        )
        predicted = F.expr(" + ".join([double_literal_sql(self.intercept), *terms]))
        return F.when(all_finite(self.features), predicted)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature``, with its ``coefficient`` and the ``intercept``."""
        rows = (
            (*term, self.intercept) for term in zip(self.features, self.coefficients)
        )
        return create_local_dataframe(
            spark, rows, "feature string, coefficient double, intercept double"
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted model and its training metrics. ``r2`` is None for a constant target."""

    model: LinearModel
    rows_used: int
    rmse: float
    r2: float | None

    @classmethod
    def of(cls, summary: Factored, features: Sequence[str]) -> "LinearFit":
        """Regress the summary's last column on the others, which are named by ``features``."""
        coefficients, intercept, ss_residual, ss_total = summary.solve()
        model = LinearModel(tuple(features), tuple(coefficients.tolist()), intercept)
        r2 = 1 - ss_residual / ss_total if ss_total > 0 else None
        return cls(
            model, int(summary.rows), float(np.sqrt(ss_residual / summary.rows)), r2
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table with ``rows_used``, ``rmse`` and ``r2`` in every row."""
        return self.model.table(spark).withColumns(
            {
                "rows_used": F.lit(self.rows_used).cast("bigint"),
                "rmse": F.lit(self.rmse),
                "r2": F.lit(self.r2).cast("double"),
            }
        )


def fit_linear(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    subset: Sequence[str] | None = None,
) -> LinearFit:
    """Fit ``target`` on the complete rows, checking completeness on ``subset`` if it is given.

    If the solution is not unique, returns the one whose standardised coefficients have the minimum
    norm. Raises ``InvalidColumnsError`` or ``NoUsableRowsError``.
    """
    summary = Factored.of(prepare_regression_rows(df, target, features, subset))
    if summary is None:
        raise NoUsableRowsError("There is no complete row to fit.")
    return LinearFit.of(summary, features)


def prepare_regression_rows(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Select the features, then the target, as doubles from usable rows. Supports streaming."""
    validate_regression_columns(df, target, features)
    model_cols = [*features, target]
    return filter_usable_rows(df, model_cols, subset).selectExpr(
        *(f"{as_double_sql(name)} AS x{i}" for i, name in enumerate(model_cols))
    )


def linear_regression(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``fit_linear`` and return ``feature``, ``coefficient`` and ``intercept`` columns."""
    return fit_linear(df, target, features, subset).model.table(df.sparkSession)


def linear_regression_by(
    df: DataFrame, by: str, features: Sequence[str] | Column, target: Column
) -> DataFrame:
    """Fit one model per ``by`` group, on named columns or an array whose length may vary by group.

    Returns ``by``, ``rows_used``, ``coefficients`` and ``intercept``. The last two are null unless
    the fit is well-conditioned: no feature is constant and ``MIN_DETERMINANT`` is met.
    """

    @F.pandas_udf("coefficients array<double>, intercept double")
    def solve_groups(
        means: pd.Series, varies: pd.Series, triangles: pd.Series
    ) -> pd.DataFrame:
        solutions = map(_solve_if_unique, means, varies, triangles)
        return pd.DataFrame(solutions, columns=["coefficients", "intercept"])

    is_array = isinstance(features, Column)
    feature_array = features if is_array else double_array(features)
    features_and_target = F.array_append(feature_array, target.cast("double"))
    values_df = df.select(
        column(by).alias("group"), features_and_target.alias("numbers")
    )
    moments_df = (
        _aggregate_ragged_moments(values_df)
        if is_array
        else _aggregate_moments(values_df, len(features) + 1)
    )
    diagonal = F.expr("filter(cells, cell -> cell.i = cell.j)")
    solution = solve_groups(diagonal["mean"], diagonal["varies"], "cells.covariance")
    solved_df = moments_df.withColumn("solution", solution)
    return solved_df.select(F.col("group").alias(by), "rows_used", "solution.*")


def _aggregate_moments(values_df: DataFrame, width: int) -> DataFrame:
    """Compute each group's ``rows_used`` and the lower-triangle ``cells`` of its covariance matrix.

    Built-in aggregates allow partial aggregation, which reduces large groups before the shuffle.
    """
    pairs = ((i, j) for i in range(width) for j in range(i + 1))
    cells = F.array(
        *(_covariance_cell(i, j, f"numbers[{i}]", f"numbers[{j}]") for i, j in pairs)
    )
    return values_df.groupBy("group").agg(
        F.count("*").alias("rows_used"), cells.alias("cells")
    )


def _aggregate_ragged_moments(values_df: DataFrame) -> DataFrame:
    """Like ``_aggregate_moments``, but explode to one row per cell so widths can vary by group."""
    pairs_df = values_df.select("*", F.posexplode("numbers").alias("i", "a")).select(
        "group", "i", "a", F.posexplode("numbers").alias("j", "b")
    )
    by_cell = pairs_df.where("j <= i").groupBy("group", "i", "j")
    cells_df = by_cell.agg(
        F.count("*").alias("count"), _covariance_cell("i", "j", "a", "b").alias("cell")
    )
    sorted_cells = F.sort_array(F.collect_list("cell"))
    return cells_df.groupBy("group").agg(
        F.max("count").alias("rows_used"), sorted_cells.alias("cells")
    )


def _covariance_cell(i: int | str, j: int | str, a: str, b: str) -> Column:
    return F.expr(
        f"""struct({i} AS i, {j} AS j, avg({a}) AS mean, (min({a}) < max({a})) IS TRUE AS varies,
            covar_pop({a}, {b}) AS covariance)"""
    )


def _solve_if_unique(
    means: np.ndarray, varies: np.ndarray, triangle: np.ndarray
) -> tuple:
    """Return one group's coefficients and intercept, or ``(None, None)`` if ill-conditioned."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.tril_indices(len(means))] = triangle
    covariance = (covariance + np.tril(covariance, -1).T) * np.outer(varies, varies)
    if not np.isfinite(covariance).all() or not (np.diag(covariance)[:-1] > 0).all():
        return None, None
    scales = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scales, scales)
    if np.linalg.det(correlation) < MIN_DETERMINANT:
        return None, None
    coefficients = np.linalg.solve(correlation, covariance[-1, :-1] / scales) / scales
    return coefficients, float(means[-1] - coefficients @ means[:-1])
