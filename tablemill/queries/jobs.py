"""End-to-end runs of the five jobs. Each query returns results read back from the output files."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.prepare import filter_usable_rows
from tablemill.plans.batch import JobBatch
from tablemill.plans.jobs import (
    DecisionTreeJob,
    ItemsetsJob,
    Job,
    KMeansJob,
    LinearRegressionJob,
    StatisticsJob,
)
from tablemill.plans.saved_results import (
    COLUMN_REPORT_SCHEMA,
    SavedResult,
    load_column_report,
)
from tablemill.plans.service import JobService, JobInterrupted
from tablemill.queries.common import (
    LISTING_FIELDS,
    METER_FIELDS,
    TRIP_SIZE_COLUMNS,
    VISIT_FIELDS,
    empty_on_no_usable_rows,
)
from tablemill.sources.tables import read_table
from tablemill.storage.workspace import materialize, new_output_path

_CENTERS_SCHEMA = "cluster_id int, day_kwh double, night_kwh double"
_PREDICTIONS_SCHEMA = (
    "rooms int, baths int, storey int, grade int, predicted_price double"
)

_TRIP_LABELS = ("service", "vehicle", "area_type")
_TRIP_MODEL_JOBS = (
    KMeansJob(TRIP_SIZE_COLUMNS),
    LinearRegressionJob("price", TRIP_SIZE_COLUMNS),
    DecisionTreeJob("price", TRIP_SIZE_COLUMNS, key="delivery_id", max_bins=32),
    ItemsetsJob(_TRIP_LABELS),
)


@empty_on_no_usable_rows(COLUMN_REPORT_SCHEMA)
def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uploaded home listings, returning one row per column."""
    return load_column_report(
        _submit_job(spark, data_dir, "listing_files", "csv", StatisticsJob())
    )


@empty_on_no_usable_rows(_CENTERS_SCHEMA)
def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the uploaded meter readings with the default settings."""
    result = _submit_job(
        spark, data_dir, "meter_files", "txt", KMeansJob(), expected=METER_FIELDS
    )
    return result.table(_CENTERS_SCHEMA)


@empty_on_no_usable_rows("feature string, coefficient double, intercept double")
def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on five features of the uploaded home listings."""
    job = LinearRegressionJob(
        "price", ["area_m2", "rooms", "baths", "age_years", "station_km"]
    )
    result = _submit_job(
        spark, data_dir, "listing_files", "csv", job, expected=LISTING_FIELDS
    )
    coefficients = result.table("feature string, coefficient double")
    return coefficients.withColumn("intercept", F.lit(result.summary()["intercept"]))


@empty_on_no_usable_rows(f"sample_no int, {_PREDICTIONS_SCHEMA}")
def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on 80% of the uploaded listings and predict prices for 15 test rows."""
    job = DecisionTreeJob(
        "price", ["rooms", "baths", "storey", "grade"], key="listing_id"
    )
    result = _submit_job(
        spark, data_dir, "listing_files", "csv", job, expected=LISTING_FIELDS
    )
    return result.numbered_table(_PREDICTIONS_SCHEMA, "sample_no")


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 itemsets over four categorical columns of the uploaded shop visits."""
    job = ItemsetsJob(["channel", "tier", "market", "is_repeat"])
    result = _submit_job(
        spark, data_dir, "visit_files", "json", job, expected=VISIT_FIELDS
    )
    top_itemsets = result.numbered_table("items string, freq bigint", "place")
    return top_itemsets.withColumn("items", F.from_json("items", "array<string>"))


def resumed_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by interrupting a five-job deliveries batch at job three and resuming."""
    deliveries = read_table(spark, data_dir, "deliveries")
    columns = [*TRIP_SIZE_COLUMNS, "price"]
    trips = materialize(
        filter_usable_rows(deliveries, columns).select(
            "delivery_id", *columns, *_TRIP_LABELS
        )
    )
    steps = [(StatisticsJob(), deliveries), *((job, trips) for job in _TRIP_MODEL_JOBS)]
    root = new_output_path(spark, "delivery_analysis")

    initial_batch = JobBatch(JobService(spark, root), "deliveries", steps)
    with suppress(JobInterrupted):
        initial_batch.start(
            should_stop=lambda job: isinstance(job, LinearRegressionJob)
        )
    resumed_batch = JobBatch(JobService(spark, root), "deliveries", steps)
    resumed_batch.start()
    return resumed_batch.report()


def _submit_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    file_type: str,
    job: Job,
    **options,
) -> SavedResult:
    service = JobService(spark, new_output_path(spark, job.table_name))
    return service.submit_files(
        read_table(spark, data_dir, table_name), file_type, job, **options
    )
