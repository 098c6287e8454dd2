"""K-means clustering and cluster profiling for deliveries and survey responses."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import double_array
from tablemill.operators import kmeans
from tablemill.operators.grouped_kmeans import kmeans_by
from tablemill.operators.itemsets import most_frequent_itemsets
from tablemill.operators.prepare import filter_usable_rows
from tablemill.operators.statistics import number_statistics
from tablemill.queries.common import (
    ANSWER_COLUMNS,
    HOUSEHOLD_LABELS,
    TRIP_MEASURES,
    TRIP_SIZE_COLUMNS,
    empty_on_no_usable_rows,
)
from tablemill.sources.tables import read_table

_TRIP_CENTER_EXPRS = ("center[0] AS distance_km", "center[1] AS weight_kg")


@empty_on_no_usable_rows(
    "cluster_id int, center array<double>, row_count bigint, cost double"
)
def kmeans_many_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deliveries on six features (k=10) and return each cluster's center, size and cost."""
    deliveries = read_table(spark, data_dir, "deliveries")
    model = kmeans.fit_kmeans(deliveries, TRIP_MEASURES, k=10)
    return model.clusters(spark)


@empty_on_no_usable_rows("response_id bigint, cluster_id int, squared_distance double")
def kmeans_assign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete survey response to a cluster based on its 30 answers."""
    _, clustered = _segment_forms(spark, data_dir)
    return clustered.select("response_id", "cluster_id", "squared_distance")


@empty_on_no_usable_rows(
    """k int, cluster_id int, distance_km double, weight_kg double, row_count bigint,
    total_cost double"""
)
def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips for each k from 2 to 10 so that k can be selected by cost."""
    deliveries = read_table(spark, data_dir, "deliveries")
    models = kmeans.fit_kmeans_sweep(deliveries, TRIP_SIZE_COLUMNS, range(2, 11))
    cluster_dfs = (
        model.clusters(spark).withColumns(
            {"k": F.lit(k), "total": F.lit(model.costs.sum())}
        )
        for k, model in models.items()
    )
    return reduce(DataFrame.union, cluster_dfs).selectExpr(
        "k", "cluster_id", *_TRIP_CENTER_EXPRS, "row_count", "total AS total_cost"
    )


@empty_on_no_usable_rows(
    "cluster_id int, distance_km double, weight_kg double, row_count bigint, rounds int"
)
def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five trip clusters from fixed initial centers, so results don't depend on node count."""
    deliveries = read_table(spark, data_dir, "deliveries")
    model = kmeans.fit_kmeans_from_mean(
        deliveries, TRIP_SIZE_COLUMNS, [0.25, 0.75, 1.25, 1.75, 2.25]
    )
    return model.clusters(spark).selectExpr(
        "cluster_id", *_TRIP_CENTER_EXPRS, "row_count", f"{model.iterations} AS rounds"
    )


def kmeans_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each shipper's trips separately (k=3), regardless of the shipper's size."""
    trips = filter_usable_rows(
        read_table(spark, data_dir, "deliveries"), TRIP_SIZE_COLUMNS
    )
    clusters = kmeans_by(trips, "shipper_id", double_array(TRIP_SIZE_COLUMNS), k=3)
    return clusters.selectExpr(
        "shipper_id", "cluster_id", *_TRIP_CENTER_EXPRS, "row_count"
    )


@empty_on_no_usable_rows(
    """cluster_id int, column_name string, center array<double>, value_count bigint, mean double,
    stddev double, min_value double, max_value double"""
)
def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips by size, then profile each cluster on four columns not used as features."""
    trips = filter_usable_rows(
        read_table(spark, data_dir, "deliveries"), TRIP_SIZE_COLUMNS
    )
    model = kmeans.fit_kmeans(trips, TRIP_SIZE_COLUMNS, k=3)
    cluster_stats = number_statistics(
        kmeans.assign_clusters(model, trips),
        ["parcels", "stop_count", "duration_min", "price"],
        by=["cluster_id"],
        finite_only=True,
    )
    stat_columns = ("value_count", "mean", "stddev", "min_value", "max_value")
    center = model.center_of("cluster_id").alias("center")
    return cluster_stats.select("cluster_id", "column_name", center, *stat_columns)


@empty_on_no_usable_rows(
    "cluster_id int, place int, center array<double>, items array<string>, freq bigint"
)
def cluster_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent household label itemsets in each cluster of survey responses."""
    model, clustered = _segment_forms(spark, data_dir)
    top_itemsets = most_frequent_itemsets(
        clustered, HOUSEHOLD_LABELS, by=["cluster_id"], subset=HOUSEHOLD_LABELS
    )
    center = model.center_of("cluster_id").alias("center")
    return top_itemsets.select("cluster_id", "place", center, "items", "freq")


def _segment_forms(
    spark: SparkSession, data_dir: str
) -> tuple[kmeans.ClusteringModel, DataFrame]:
    responses = filter_usable_rows(
        read_table(spark, data_dir, "survey_answers"), ANSWER_COLUMNS
    )
    model = kmeans.fit_kmeans(responses, ANSWER_COLUMNS, k=4)
    return model, kmeans.assign_clusters(model, responses)
