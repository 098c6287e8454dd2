"""The five analysis jobs. Each turns a table into a small result table and a summary."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import column, make_unique_name
from tablemill.operators.itemsets import MIN_SUPPORT, most_frequent_itemsets
from tablemill.operators.kmeans import fit_kmeans
from tablemill.operators.prepare import (
    validate_columns,
    validate_regression_columns,
    drop_incomplete,
    filter_usable_rows,
)
from tablemill.operators.profiling import describe_columns, statistics_table
from tablemill.operators.regression import fit_linear
from tablemill.operators.rules import MIN_CONFIDENCE
from tablemill.operators.splits import train_test_split
from tablemill.operators.trees import prediction_sample, tree_fit, tree_predict
from tablemill.storage.workspace import materialize

DEFAULT_K = 3
DEFAULT_DEPTH = 3
SAMPLE_ROWS = 15


@dataclass(frozen=True)
class JobResult:
    """A result table, whose size depends only on the job's settings, and its summary metrics."""

    table: DataFrame
    summary: dict[str, Any]
    rows_used: int


class Job(Protocol):
    """An analysis with its settings, and the names under which its results are saved."""

    name: ClassVar[str]
    table_name: ClassVar[str]
    summary_name: ClassVar[str]

    def settings(self) -> dict[str, Any]:
        """Return the settings to record in the status log so that the job can be restarted."""

    def run(self, df: DataFrame) -> JobResult:
        """Run the full analysis. Raises ``InvalidColumnsError`` or ``NoUsableRowsError``."""


@dataclass(frozen=True)
class StatisticsJob:
    """Profile a table: its shape and each column's type, nulls, count, mean, stddev and range."""

    name: ClassVar[str] = "Statistics"
    table_name: ClassVar[str] = "stats_table"
    summary_name: ClassVar[str] = "stats_summary"

    def settings(self) -> dict[str, Any]:
        return {}

    def run(self, df: DataFrame) -> JobResult:
        validate_columns(df, df.columns, numeric=False)
        stats_df = describe_columns(df)
        column_stats = stats_df.collect()
        null_percentages = {
            row.column_name: row.null_percentage for row in column_stats
        }
        summary = {
            "rows": column_stats[0].row_count,
            "columns": len(column_stats),
            "dtypes": [{"column": name, "dtype": dtype} for name, dtype in df.dtypes],
            "null_percentage": {name: null_percentages[name] for name in df.columns},
        }
        table = statistics_table(
            create_local_dataframe(df.sparkSession, column_stats, stats_df.schema),
            df.schema,
        )
        return JobResult(table, summary, summary["rows"])


@dataclass(frozen=True)
class KMeansJob:
    """Compute ``k`` cluster centres, by default on the first two numeric columns."""

    columns: Sequence[str] | None = None
    k: int = DEFAULT_K

    name: ClassVar[str] = "K-Means"
    table_name: ClassVar[str] = "kmeans_centers"
    summary_name: ClassVar[str] = "kmeans_meta"

    def settings(self) -> dict[str, Any]:
        return {"k": self.k, "cols": self.columns}

    def run(self, df: DataFrame) -> JobResult:
        model = fit_kmeans(df, self.columns, self.k)
        table = model.center_table(df.sparkSession, "Cluster ID")
        summary = {"k": self.k, "columns": model.columns}
        return JobResult(table, summary, int(model.row_counts.sum()))


@dataclass(frozen=True)
class LinearRegressionJob:
    """Fit least-squares coefficients and an intercept on all complete rows."""

    target: str
    features: Sequence[str]

    name: ClassVar[str] = "Linear Regression"
    table_name: ClassVar[str] = "linear_regression_coefficients"
    summary_name: ClassVar[str] = "linear_regression_meta"

    def settings(self) -> dict[str, Any]:
        return {"y": self.target, "x": self.features}

    def run(self, df: DataFrame) -> JobResult:
        fit = fit_linear(df, self.target, self.features)
        table = (
            fit.model.table(df.sparkSession)
            .drop("intercept")
            .toDF("Feature", "Coefficient")
        )
        return JobResult(table, {"intercept": fit.model.intercept}, fit.rows_used)


@dataclass(frozen=True)
class DecisionTreeJob:
    """Fit a regression tree on 80% of the rows and return a sample of its test set predictions.

    If ``key`` is set, that column determines the train/test split and the sample order; otherwise
    both are pseudorandom. See ``tree_fit`` for ``max_bins``.
    """

    target: str
    features: Sequence[str]
    max_depth: int = DEFAULT_DEPTH
    key: str | None = None
    max_bins: int | None = None

    name: ClassVar[str] = "Decision Tree"
    table_name: ClassVar[str] = "decision_tree_predictions_sample"
    summary_name: ClassVar[str] = "decision_tree_meta"

    def settings(self) -> dict[str, Any]:
        return {"y": self.target, "x": self.features, "max_depth": self.max_depth}

    def run(self, df: DataFrame) -> JobResult:
        validate_regression_columns(df, self.target, self.features)
        model_cols = [*self.features, self.target]
        selected_cols = (
            model_cols if self.key in (None, *model_cols) else [*model_cols, self.key]
        )
        usable_df = materialize(
            filter_usable_rows(df, model_cols).select(*map(column, selected_cols))
        )
        train, test = train_test_split(usable_df, key=self.key)
        if train.isEmpty():
            raise NoUsableRowsError(
                "There is no training row to fit.", usable_df.count()
            )
        tree = tree_fit(
            train, self.target, self.features, self.max_depth, max_bins=self.max_bins
        )

        prediction_col, rank_col = (
            make_unique_name(name, selected_cols) for name in ("prediction", "rank")
        )
        sort_key = (
            F.xxhash64(*map(column, model_cols))
            if self.key is None
            else column(self.key)
        )
        scored_df = tree_predict(tree, test, prediction_col).withColumn(
            rank_col, sort_key
        )
        sample_df = prediction_sample(
            scored_df,
            self.target,
            self.features,
            SAMPLE_ROWS,
            [rank_col],
            prediction_col,
        )
        table = create_local_dataframe(
            df.sparkSession, sample_df.collect(), sample_df.schema
        )
        return JobResult(table, {"max_depth": self.max_depth}, usable_df.count())


@dataclass(frozen=True)
class ItemsetsJob:
    """Find the 15 most frequent itemsets among the selected columns' values."""

    columns: Sequence[str]

    name: ClassVar[str] = "FPGrowth"
    table_name: ClassVar[str] = "fpgrowth_itemsets_top15"
    summary_name: ClassVar[str] = "fpgrowth_meta"

    def settings(self) -> dict[str, Any]:
        return {"cols": self.columns}

    def run(self, df: DataFrame) -> JobResult:
        itemsets = sorted(
            most_frequent_itemsets(df, self.columns).collect(),
            key=lambda row: row.place,
        )
        rows = [(row["items"], row.freq) for row in itemsets]
        table = create_local_dataframe(
            df.sparkSession, rows, "items array<string>, freq bigint"
        )
        summary = {"minSupport": MIN_SUPPORT, "minConfidence": MIN_CONFIDENCE}
        return JobResult(
            table,
            summary,
            itemsets[0].rows_used if itemsets else drop_incomplete(df).count(),
        )


JOB_TYPES = (
    StatisticsJob,
    KMeansJob,
    LinearRegressionJob,
    DecisionTreeJob,
    ItemsetsJob,
)
