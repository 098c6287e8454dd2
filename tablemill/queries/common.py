"""Schemas, column groups and helpers shared by the queries."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.frames import create_local_dataframe, ensure_min_partitions
from tablemill.functions.file_names import file_type
from tablemill.sources.delimited import read_validated_csv
from tablemill.sources.tables import read_table
from tablemill.storage.file_store import store_text_files, file_id_from_path
from tablemill.storage.workspace import new_output_path

Query = Callable[[SparkSession, str], DataFrame]

# Schemas of the datasets ingested from raw files.
LISTING_FIELDS = """
    listing_id bigint, listed_on date, updated_at timestamp, town string, home_type string,
    rooms int, baths int, storey int, grade int, area_m2 double, age_years int, station_km double,
    garden boolean, monthly_fee string, price double"""
METER_FIELDS = """
    meter_code string, read_on date, day_kwh double, night_kwh double, peak_kw double,
    outages int, tariff string, site string"""
VISIT_FIELDS = """
    campaign string, channel string, device struct<kind: string, width: bigint>, is_repeat boolean,
    market string, page_views bigint, spend double, started_at string, tags array<string>,
    tier string, visit_id bigint"""
TICKET_FIELDS = """
    `Ticket No` bigint, `opened.on` date, items int, features int, `hours spent` double,
    `cost.total (€)` double, note string"""

# Column groups in the deliveries table.
TRIP_SIZE_COLUMNS = ("distance_km", "weight_kg")
TRIP_MEASURES = (
    *TRIP_SIZE_COLUMNS,
    "parcels",
    "temperature_c",
    "duration_min",
    "price",
)
TRIP_PLAN_COLUMNS = ("parcels", "stop_count", "start_hour")
PRICE_FEATURES = (*TRIP_SIZE_COLUMNS, "parcels", "stop_count")

# Column groups in the survey_answers table.
ANSWER_COLUMNS = tuple(f"q{number:02}" for number in range(1, 31))
HOUSEHOLD_LABELS = ("age_band", "housing", "occupation", "commute", "shops_at")
HOUSEHOLD_TRAITS = (
    *HOUSEHOLD_LABELS,
    "owns_car",
    "owns_bike",
    "owns_pet",
    "has_garden",
)


def stage_upload_files(
    spark: SparkSession, data_dir: str, table_name: str, extension: str
) -> str:
    """Write a table of raw files to a new staging directory and return its path."""
    staging_dir = new_output_path(spark, table_name)
    store_text_files(read_table(spark, data_dir, table_name), staging_dir, extension)
    return staging_dir


def read_ticket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all repair ticket records and validate them against the declared schema."""
    staging_dir = stage_upload_files(spark, data_dir, "ticket_files", "csv")
    records = read_validated_csv(spark, staging_dir, TICKET_FIELDS)
    return records.withColumn("file_id", file_id_from_path("path")).drop("path")


def read_pdf_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads that have a PDF file extension."""
    uploads = read_table(spark, data_dir, "uploads")
    return ensure_min_partitions(uploads.filter(file_type(F.col("file_name")) == "pdf"))


def empty_on_no_usable_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` on ``NoUsableRowsError``."""

    def decorator(query: Query) -> Query:
        @functools.wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoUsableRowsError:
                return create_local_dataframe(spark, [], schema)

        return wrapper

    return decorator
