"""File system operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
from os import PathLike

from pyspark.sql import SparkSession

Location = str | PathLike


def escape_glob(location: Location) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


class StoragePath:
    """A path on any file system configured for the session, such as HDFS, S3 or local disk."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._address = self._path.toString()

    def __str__(self) -> str:
        return self._address

    def __fspath__(self) -> str:
        return self._address

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> StoragePath:
        self._files.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to `target`. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")
