"""Distributed aggregation over cached NumPy blocks.

Clustering, tree histograms and support counting all reduce a table to a vector of
sums whose length depends on the model and not on the number of rows. Each task computes partial
sums over its blocks of rows, which are then added together.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.frames import get_task_slots
from tablemill.storage.workspace import cached

_MAX_UNSHUFFLED_VALUES = 2**18


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of double columns to a matrix of shape ``(num_columns, num_rows)``."""
    return np.stack([values.to_numpy(zero_copy_only=False) for values in batch.columns])


@dataclass(frozen=True)
class CachedBlocks:
    """A table cached as NumPy arrays of a few thousand rows each, for fast repeated scans.

    Each scan uses at most ``max_tasks`` tasks, regardless of the table's partition count.
    """

    packed: DataFrame
    max_tasks: int

    def per_task(
        self,
        aggregate_fn: Callable[[Iterator[np.ndarray]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to each task's blocks and return the resulting rows."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield aggregate_fn(
                block for batch in batches for block in _deserialize_blocks(batch)
            )

        return self.packed.coalesce(self.max_tasks).mapInArrow(
            aggregate_partition, schema
        )

    def sum(
        self, block_fn: Callable[[np.ndarray], np.ndarray], length: int
    ) -> np.ndarray:
        """Map each block to a vector of ``length`` values with ``block_fn`` and sum the vectors.

        Partial sums are combined in a shuffle unless their maximum total size is small enough to
        collect directly to the driver.
        """

        def sum_partition(blocks: Iterator[np.ndarray]) -> pa.RecordBatch:
            total = sum((block_fn(block).ravel() for block in blocks), np.zeros(length))
            indices = np.flatnonzero(total)
            return pa.record_batch({"cell": indices, "value": total[indices]})

        sums_df = self.per_task(sum_partition, "cell bigint, value double")
        if self.max_tasks * length > _MAX_UNSHUFFLED_VALUES:
            sums_df = sums_df.groupBy("cell").agg(F.sum("value"))
        indices, values = (col.to_numpy() for col in sums_df.toArrow().columns)
        return np.bincount(indices, values, length).astype(float)

    def pick(self, select_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Apply ``select_fn`` to each block and return each output row as a ``values`` array."""

        def select_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    row
                    for block in _deserialize_blocks(batch)
                    for row in select_fn(block).tolist()
                ]
                yield pa.record_batch(
                    {"values": pa.array(rows, pa.list_(pa.float64()))}
                )

        return self.packed.coalesce(self.max_tasks).mapInArrow(
            select_rows, "values array<double>"
        )


@contextmanager
def cache_blocks(
    df: DataFrame, pack: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[CachedBlocks]:
    """Pack each batch of rows into one array and cache it on the executors, without a shuffle."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = io.BytesIO()
            np.save(buffer, pack(batch), allow_pickle=False)
            yield pa.record_batch({"block": [buffer.getvalue()]})

    with cached(df.mapInArrow(serialize_batches, "block binary")) as packed_df:
        # Populate the cache with the scan's original partitioning to keep task retries cheap.
        packed_df.write.format("noop").mode("append").save()
        yield CachedBlocks(packed_df, 2 * get_task_slots(df.sparkSession))


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.load(io.BytesIO(block.as_py())) for block in batch["block"])
