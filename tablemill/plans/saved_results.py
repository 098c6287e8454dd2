"""Reading saved job results, in the same application or a later one."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.operators.profiling import STATISTICS
from tablemill.operators.regression import LinearModel
from tablemill.plans.jobs import Job, LinearRegressionJob
from tablemill.sources.schemas import Schema
from tablemill.sources.sinks import read_saved_csv
from tablemill.storage.paths import SharedPath

COLUMN_REPORT_SCHEMA = """
    column_name string, ordinal int, dtype string, row_count bigint, null_percentage double,
    value_count bigint, mean double, stddev double, min_number double, max_number double,
    min_text string, max_text string"""


@dataclass(frozen=True)
class SavedResult:
    """A job's table and summary files. The folder exists only once both are fully written."""

    folder: SharedPath
    job: Job | type[Job]

    @property
    def table_path(self) -> str:
        return str(self.folder / f"{self.job.table_name}.csv")

    @property
    def summary_path(self) -> str:
        return str(self.folder / f"{self.job.summary_name}.json")

    def table(self, schema: Schema | None = None) -> DataFrame:
        """Read the table, applying ``schema`` by position, or else as strings named by the header."""
        return read_saved_csv(self.folder.spark, self.table_path, schema)

    def numbered_table(self, schema: Schema, row_number_col: str) -> DataFrame:
        """Read the table with 1-based row numbers. Relies on it being one file, read by one task."""
        row_number = (F.monotonically_increasing_id() + 1).cast("int")
        return self.table(schema).select(row_number.alias(row_number_col), "*")

    def summary(self) -> dict[str, Any]:
        """Read the job's saved summary metrics and timings."""
        return SharedPath(self.folder.spark, self.summary_path).read_json()


def load_linear_model(spark: SparkSession, result_folder: str) -> LinearModel:
    """Load the model that a linear regression job saved in ``result_folder``."""
    result = SavedResult(SharedPath(spark, result_folder), LinearRegressionJob)
    features, coefficients = zip(
        *result.table("Feature string, Coefficient double").collect()
    )
    return LinearModel(features, coefficients, result.summary()["intercept"])


def load_column_report(result: SavedResult) -> DataFrame:
    """Combine a statistics job's table and summary into one typed row per input column."""
    summary, table = result.summary(), result.table()
    stats_rows = table.collect()
    is_shape_only = len(stats_rows) != len(STATISTICS)
    stats_by_column = (
        {} if is_shape_only else dict(list(zip(table.columns, zip(*stats_rows)))[1:])
    )

    def build_report_row(ordinal: int, name: str, dtype: str) -> tuple:
        null_percentage = summary["null_percentage"][name]
        count, mean, stddev, min_value, max_value = stats_by_column.get(
            name, [None] * len(STATISTICS)
        )
        if dtype == "string":
            count = count or round(summary["rows"] * (1 - (null_percentage or 0) / 100))
            ranges = (None, None, min_value, max_value)
        else:
            ranges = (
                _parse_optional_float(min_value),
                _parse_optional_float(max_value),
                None,
                None,
            )
        moments = (
            None if count is None else int(count),
            _parse_optional_float(mean),
            _parse_optional_float(stddev),
        )
        return name, ordinal, dtype, summary["rows"], null_percentage, *moments, *ranges

    columns = enumerate(summary["dtypes"], start=1)
    rows = (
        build_report_row(ordinal, entry["column"], entry["dtype"])
        for ordinal, entry in columns
    )
    return create_local_dataframe(result.folder.spark, rows, COLUMN_REPORT_SCHEMA)


def _parse_optional_float(text: str | None) -> float | None:
    return None if text is None else float(text)
