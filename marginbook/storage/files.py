"""Helpers for folders, marker files and Parquet writes on any Spark-supported file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent partition writers per task before Spark falls back to a sort-based write.
_MAX_OPEN_FILES = 32


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> None:
    """Write ``df`` as Parquet to a new folder, optionally partitioned by ``partition_by``.

    Rebalancing coalesces small partitions and splits large ones across tasks. Disabling it avoids
    the shuffle, but each task writes one file per partition value, so cardinality should be low.
    """
    if not partition_by:
        df.write.parquet(path)
    elif rebalance:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        conf = df.sparkSession.conf
        previous_limit = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        try:
            df.write.partitionBy(partition_by).parquet(path, compression="zstd")
        finally:
            conf.set(_OPEN_FILES_SETTING, previous_limit)


class Folder:
    """A folder on a Hadoop file system. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Checks the folder itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the entries that match a glob pattern."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or ()
        )
        return sorted(status.getPath().getName() for status in matches)

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a staging file and renaming it."""
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(staging_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.child(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"cannot rename {self.child(name)} to {self.child(new_name)}")

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
