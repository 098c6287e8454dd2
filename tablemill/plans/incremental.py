"""Statistics that are updated incrementally with each load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.statistics import merge_statistics, number_statistics
from tablemill.storage.batch_tables import BatchTable


class StoredStatistics:
    """Cumulative ``number_statistics`` for all loaded rows, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self._table = BatchTable(spark, path, keep_history=True)
        self._columns = columns

    def merge(self, load_id: str, df: DataFrame) -> None:
        """Merge a load into the stored statistics, scanning only ``df``. Idempotent per ``load_id``."""
        if load_id in self._table:
            return
        stats = number_statistics(df, self._columns)
        stored_stats = self._table.read()
        if stored_stats is not None:
            stats = merge_statistics(stats.unionByName(stored_stats.drop("load")))
        self._table.replace(load_id, stats.select(F.lit(load_id).alias("load"), "*"))

    def current(self) -> DataFrame | None:
        """Return one row per column with the latest ``load`` id, or None before the first load."""
        return self._table.read()

    def history(self) -> DataFrame | None:
        """Return a snapshot of the statistics after each ``load``."""
        return self._table.history()
