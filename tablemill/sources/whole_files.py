"""Reader for non-splittable text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file under ``path`` as one row with ``path`` and ``file_text``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("file_text")
    )
