"""Directory listings, marker files and small JSON records on any file system Spark can access."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on HDFS, an object store or a shared mount. Never reads or writes table data."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path, unescaped as Spark readers and tables expect."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the directory's sorted non-hidden names, or an empty list if it is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def count_numbered(self, at_least: int = 0) -> int:
        """Count the consecutive files ``0.json``, ``1.json``, ... using exponential search."""

        def is_absent(index: int) -> bool:
            return not (self / f"{index}.json").exists()

        bound = 1
        while not is_absent(at_least + bound - 1):
            bound *= 2
        return at_least + bisect_left(
            range(at_least, at_least + bound - 1), True, key=is_absent
        )

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"Could not move {self} to {target}.")

    def remove(self) -> None:
        """Delete recursively. Use only on a uniquely named directory that the caller created."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def write_json(self, record: dict[str, Any]) -> None:
        """Atomically create this file with a single line of UTF-8 JSON."""
        temp_file = self._hidden_sibling()
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(
                f"{json.dumps(record, ensure_ascii=False)}\n".encode(errors="replace")
            )
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> dict[str, Any]:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def new_temporary_child(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when Spark exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    @contextmanager
    def drafted(self) -> Iterator["SharedPath"]:
        """Yield a hidden staging directory that is renamed to this path if the block succeeds."""
        staging_dir = self._hidden_sibling()
        file_system, path = staging_dir._resolve()
        file_system.mkdirs(path)
        try:
            yield staging_dir
            staging_dir.move_to(self)
        except BaseException:
            file_system.delete(path, True)
            raise

    def _hidden_sibling(self) -> "SharedPath":
        parent, slash, _ = self.path.rpartition("/")
        return SharedPath(self.spark, f"{parent}{slash}.draft-{uuid.uuid4().hex}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
