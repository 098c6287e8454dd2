"""Folders and intermediate tables under the cluster's ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablemill.storage.paths import SharedPath

# Small row groups let many tasks read a single task's output in parallel.
ROW_GROUP_BYTES = 8 * 2**20

_scoped_intermediates: ContextVar[list[SharedPath]] = ContextVar("short_lived")


def get_shared_root(spark: SparkSession) -> SharedPath:
    """Return the session's shared directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablemill-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's output."""
    return str(get_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to an intermediate table that lasts until Spark exits, and read it back.

    This truncates lineage, tolerates executor loss and gives the optimizer accurate sizes.
    """
    return _write_and_reload(df, _new_intermediate_path(df.sparkSession))


def materialize_bucketed(df: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Like ``materialize``, but bucket the table so that joins on ``keys`` do not shuffle it.

    ``df`` should be partitioned the same way; otherwise every task writes one file per bucket.
    """
    spark = df.sparkSession
    table_name = f"intermediate_{uuid.uuid4().hex}"
    path = _new_intermediate_path(spark)
    writer = df.write.bucketBy(num_buckets, *keys).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.saveAsTable(table_name, format="parquet", path=path.qualified())
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result. The last is kept until Spark exits.

    Once a step's result is written, its intermediates and the previous result are deleted, so the
    shared directory holds at most two results at a time. The input ``df`` is not affected.
    """
    previous_path = None
    for step in steps:
        path = get_shared_root(df.sparkSession).new_temporary_child("step")
        with intermediate_scope():
            df = _write_and_reload(step(df), path)
        if previous_path is not None:
            previous_path.remove()
        previous_path = path
    return df


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block."""
    token = _scoped_intermediates.set(paths := [])
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for path in paths:
            path.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _new_intermediate_path(spark: SparkSession) -> SharedPath:
    path = get_shared_root(spark).new_temporary_child("intermediate")
    _scoped_intermediates.get([]).append(path)
    return path


def _write_and_reload(df: DataFrame, path: SharedPath) -> DataFrame:
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        str(path), mode="append"
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
