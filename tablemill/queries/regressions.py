"""Linear regression and regression tree queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.operators.evaluation import evaluate_holdout
from tablemill.operators.prepare import filter_usable_rows
from tablemill.operators.regression import fit_linear, linear_regression_by
from tablemill.operators.splits import is_held_out
from tablemill.operators.tree_model import NODE_SCHEMA
from tablemill.operators.trees import tree_fit, tree_predict
from tablemill.plans.jobs import LinearRegressionJob
from tablemill.plans.saved_results import load_linear_model
from tablemill.plans.service import JobService
from tablemill.queries.common import (
    ANSWER_COLUMNS,
    PRICE_FEATURES,
    TRIP_PLAN_COLUMNS,
    TRIP_SIZE_COLUMNS,
    empty_on_no_usable_rows,
    read_ticket_records,
)
from tablemill.sources.tables import read_table
from tablemill.storage.workspace import materialize, new_output_path

_COEFFICIENTS_SCHEMA = (
    "feature string, coefficient double, intercept double, rows_used bigint"
)


@empty_on_no_usable_rows(f"{_COEFFICIENTS_SCHEMA}, rmse double, r2 double")
def linear_regression_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress satisfaction on the 30 survey answers and report goodness of fit."""
    fit = fit_linear(
        read_table(spark, data_dir, "survey_answers"), "satisfaction", ANSWER_COLUMNS
    )
    return fit.table(spark)


@empty_on_no_usable_rows("response_id bigint, monthly_spend double, fitted double")
def linear_regression_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score monthly spend on collinear features, where one is the sum of the other two."""
    features = ["adults", "children", "household"]
    model_columns = [*features, "monthly_spend"]
    survey_df = filter_usable_rows(
        read_table(spark, data_dir, "survey_answers"),
        model_columns,
        subset=model_columns,
    )
    model = fit_linear(survey_df, "monthly_spend", features, subset=model_columns).model
    return survey_df.select(
        "response_id", "monthly_spend", model.prediction().alias("fitted")
    )


@empty_on_no_usable_rows(_COEFFICIENTS_SCHEMA)
def linear_regression_odd_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit repair costs on manually entered files whose column names contain dots and spaces."""
    tickets = read_ticket_records(spark, data_dir).select("record.*")
    fit = fit_linear(
        materialize(tickets), "cost.total (€)", ["items", "features", "hours spent"]
    )
    return fit.table(spark).drop("rmse", "r2")


def linear_regression_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one price model per shipper in a single pass."""
    features = [*TRIP_SIZE_COLUMNS, "parcels"]
    trips = filter_usable_rows(
        read_table(spark, data_dir, "deliveries"), [*features, "price"]
    )
    models = linear_regression_by(trips, "shipper_id", features, F.col("price"))
    return models.selectExpr(
        "shipper_id",
        "rows_used",
        "intercept",
        "coefficients[0] AS per_km",
        "coefficients[1] AS per_kg",
        "coefficients[2] AS per_parcel",
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a price model, reload it and predict the missing prices."""
    deliveries = read_table(spark, data_dir, "deliveries")
    service = JobService(spark, new_output_path(spark, "price_model"))
    try:
        job_result = service.run(
            "price_model", LinearRegressionJob("price", PRICE_FEATURES), deliveries
        )
    except NoUsableRowsError:
        prediction = F.lit(None).cast("double")
    else:
        prediction = load_linear_model(spark, str(job_result.folder)).prediction()
    missing_price_df = deliveries.filter("price IS NULL OR isnan(price)")
    return missing_price_df.select("delivery_id", prediction.alias("predicted_price"))


@empty_on_no_usable_rows(NODE_SCHEMA)
def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a depth-5 tree that predicts trip duration from continuous features."""
    features = [*TRIP_SIZE_COLUMNS, "stop_count", "start_hour", "temperature_c"]
    deliveries = read_table(spark, data_dir, "deliveries")
    return tree_fit(
        deliveries, "duration_min", features, max_depth=5, max_bins=128
    ).table(spark)


@empty_on_no_usable_rows(
    """delivery_id bigint, parcels int, stop_count int, start_hour int, duration_min double,
    prediction double"""
)
def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on the training set and predict the duration of each trip in the holdout set."""
    trips = _read_keyed_model_rows(
        spark,
        data_dir,
        "deliveries",
        "delivery_id",
        [*TRIP_PLAN_COLUMNS, "duration_min"],
    )
    is_holdout = is_held_out("delivery_id")
    tree = tree_fit(trips.filter(~is_holdout), "duration_min", TRIP_PLAN_COLUMNS)
    return tree_predict(tree, trips.filter(is_holdout))


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout RMSE for satisfaction trees of depth 2 to 5.

    Only the deepest tree is fitted, since truncating it yields the shallower ones.
    """
    model_columns = [*ANSWER_COLUMNS, "satisfaction"]
    survey_df = _read_keyed_model_rows(
        spark, data_dir, "survey_answers", "response_id", model_columns
    )
    is_holdout = is_held_out("response_id")
    depths = range(2, 6)
    try:
        tree = tree_fit(
            survey_df.filter(~is_holdout), "satisfaction", ANSWER_COLUMNS, max(depths)
        )
        predictions = {str(depth): tree.prediction(depth) for depth in depths}
    except NoUsableRowsError:
        predictions = {str(depth): F.lit(None) for depth in depths}
    return evaluate_holdout(
        survey_df, "satisfaction", is_holdout, predictions
    ).selectExpr(
        "int(model) AS max_depth", "train_rows", "test_rows", "train_rmse", "test_rmse"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a mean baseline, a linear model and a tree for price on the same holdout set."""
    model_columns = [*TRIP_PLAN_COLUMNS, "price"]
    trips = materialize(
        _read_keyed_model_rows(
            spark, data_dir, "deliveries", "delivery_id", model_columns
        )
    )
    is_holdout = is_held_out("delivery_id")
    train_df = trips.filter(~is_holdout)
    try:
        tree = tree_fit(train_df, "price", TRIP_PLAN_COLUMNS)
        predictions = {
            "mean": tree.prediction(max_depth=0),
            "linear": fit_linear(
                train_df, "price", TRIP_PLAN_COLUMNS
            ).model.prediction(),
            "tree": tree.prediction(),
        }
    except NoUsableRowsError:
        predictions = dict.fromkeys(["mean", "linear", "tree"], F.lit(None))
    return evaluate_holdout(trips, "price", is_holdout, predictions).selectExpr(
        "model",
        "train_rows",
        "test_rows",
        "test_rmse AS rmse",
        "test_mae AS mae",
        "test_r2 AS r2",
    )


def _read_keyed_model_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    key_column: str,
    model_columns: list[str],
) -> DataFrame:
    return filter_usable_rows(read_table(spark, data_dir, table), model_columns).select(
        key_column, *model_columns
    )
