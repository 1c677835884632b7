"""Paths on any file system that Spark is configured for."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StoragePath:
    """A path accessed through the Hadoop FileSystem API, for listings and metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def hidden_sibling(self, suffix: str) -> "StoragePath":
        """Return the sibling path ``_<name>.<suffix>``, which Parquet readers ignore."""
        parent, _, name = self.qualified().rpartition("/")
        return StoragePath(self.spark, f"{parent}/_{name}.{suffix}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark; empty if the directory is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(
            name for name in names if not name.startswith(("_", ".")) or "=" in name
        )

    def partitions(self, column: str) -> dict[int, str]:
        """Map each integer partition value to its ``column=<value>`` directory path."""
        split_names = (name.partition("=") for name in self.names())
        return {
            int(value): f"{self}/{key}={value}"
            for key, _, value in split_names
            if key == column
        }

    def data_files(self) -> Iterator[str]:
        """Recursively yield the relative path of every Spark part file under this directory."""
        for name in self.names():
            if name.startswith("part-"):
                yield name
            elif self._file_system.isDirectory((child := self / name)._hadoop_path):
                yield from (f"{name}/{file}" for file in child.data_files())

    def remove_file(self) -> None:
        """Delete this file. The delete is non-recursive."""
        self._file_system.delete(self._hadoop_path, False)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "StoragePath") -> None:
        """Move to ``target`` with a single rename; fail if it already exists."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file; fail if it already exists."""
        parent = self.path.rpartition("/")[0]
        temp_path = StoragePath(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)
