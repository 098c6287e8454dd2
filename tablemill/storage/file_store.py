"""Write DataFrame rows as individual files from the executors."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.file_names import safe_file_name
from tablemill.storage.paths import SharedPath


def store_files(df: DataFrame, output_dir: str, name: Column, content: Column) -> int:
    """Write each row's ``content`` unchanged to the file ``name`` directly under ``output_dir``.

    Files are renamed into place once fully written and existing files are skipped, so task retries
    and reruns are idempotent. Returns the number of files written by this call.
    """
    target = SharedPath(df.sparkSession, output_dir)
    target.make_folder()
    uri = re.sub(r"^s3[an]:", "s3:", target.uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        num_written = sum(
            _write_if_absent(file_system, root, file_name.as_py(), data.as_buffer())
            for batch in batches
            for file_name, data in zip(*batch.columns)
        )
        yield pa.record_batch({"written": [num_written]})

    files_df = df.select(
        safe_file_name(name).alias("name"), content.cast("binary").alias("content")
    )
    return (
        files_df.mapInArrow(write_partition, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def store_text_files(df: DataFrame, output_dir: str, extension: str) -> int:
    """Write each row's ``file_text`` to a file named ``<file_id>.<extension>``."""
    name = F.concat_ws(".", "file_id", F.lit(extension))
    return store_files(df, output_dir, name, F.col("file_text"))


def file_id_from_path(path: str | Column) -> Column:
    """Extract the ``file_id`` from the path of a file written by ``store_text_files``."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1).cast("bigint")


def _write_if_absent(
    file_system: arrow_fs.FileSystem, root: str, name: str, data: pa.Buffer
) -> bool:
    path = f"{root}/{name}"
    if file_system.get_file_info(path).is_file:
        return False
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    file_system.move(temp_path, path)
    return True
