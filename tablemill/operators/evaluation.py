"""Regression metrics on training and holdout data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablemill.functions.columns import as_double_sql, make_unique_name
from tablemill.operators.per_column import compute_column_metrics


def evaluate_holdout(
    df: DataFrame, target: str, is_holdout: Column, predictions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate any number of regression models in one scan.

    Returns one row per ``model`` in ``predictions``, with ``<split>_rows``, ``<split>_rmse``,
    ``<split>_mae`` and ``<split>_r2`` for the ``train`` and ``test`` splits. Error metrics are null
    for a split with no rows or predictions. ``r2`` is also null for a constant target.
    """
    actual_col, split_col = (
        make_unique_name(name, predictions) for name in ("actual", "side")
    )
    scored_df = df.select(
        F.expr(as_double_sql(target)).alias(actual_col),
        F.when(is_holdout, "test").otherwise("train").alias(split_col),
        *(
            prediction.cast("double").alias(name)
            for name, prediction in predictions.items()
        ),
    )

    def build_metrics(prediction_col: str, _: DataType) -> dict[str, str]:
        metrics = {}
        for split in ("train", "test"):
            actual_sql = f"IF({split_col} = '{split}', {actual_col}, NULL)"
            mse_sql = f"avg(pow({actual_sql} - {prediction_col}, 2))"
            r2_sql = f"1 - try_divide({mse_sql}, var_pop({actual_sql}))"
            metrics |= {
                f"{split}_rows": f"count({actual_sql})",
                f"{split}_rmse": f"sqrt({mse_sql})",
                f"{split}_mae": f"avg(abs({actual_sql} - {prediction_col}))",
                f"{split}_r2": f"IF(min({actual_sql}) < max({actual_sql}), {r2_sql}, NULL)",
            }
        return metrics

    metrics_df = compute_column_metrics(scored_df, list(predictions), build_metrics)
    return metrics_df.withColumnRenamed("column_name", "model")
