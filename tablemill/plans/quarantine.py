"""Loading valid records from manually entered files and quarantining invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.sources.delimited import BAD_VALUE, WRONG_WIDTH
from tablemill.storage.workspace import cached


def load_with_quarantine(records: DataFrame, root: str) -> DataFrame:
    """Write valid and invalid records to separate tables.

    ``records`` is the output of ``read_validated_csv`` plus a ``file_id`` column. Valid, typed
    records go to ``root/good``, and invalid ones to ``root/quarantine`` with their ``reason`` and
    raw text. Returns record counts from both tables for each file with at least one record.
    """
    with cached(records):
        valid_df = records.filter("problem IS NULL").select("file_id", "record.*")
        valid_df.write.parquet(f"{root}/good")
        quarantined_df = records.filter("problem IS NOT NULL").selectExpr(
            "file_id", "record_no", "problem AS reason", "record_text"
        )
        quarantined_df.write.parquet(f"{root}/quarantine")

    reader = records.sparkSession.read.schema(
        quarantined_df.select("file_id", "reason").schema
    )
    loaded_df = reader.parquet(f"{root}/good").withColumn("reason", F.lit(None))
    return (
        loaded_df.union(reader.parquet(f"{root}/quarantine"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("reason").isNull()).alias("good_records"),
            F.count_if(F.col("reason") == WRONG_WIDTH).alias("wrong_width"),
            F.count_if(F.col("reason") == BAD_VALUE).alias("bad_value"),
        )
    )
