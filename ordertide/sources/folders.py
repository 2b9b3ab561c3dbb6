"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A file system path that may not exist yet. `folder / name` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self._hadoop_path.getParent().toString())

    def absolute(self) -> "Folder":
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return the sorted child names, excluding the hidden entries that Spark readers skip."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files at this path."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write_until_exit(self, df: DataFrame) -> None:
        """Write `df` to this path, which must not exist, and delete it at application exit."""
        df.write.mode("errorifexists").parquet(self.path)
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[None]:
        """Write `df` to this path, which must not exist, and delete it after the `with` block."""
        df.write.mode("errorifexists").parquet(self.path)
        try:
            yield
        finally:
            self._file_system.delete(self._hadoop_path, True)

    def write_once(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        or_else: Iterable["Folder"] = (),
    ) -> "Folder | None":
        """Atomically write `df` to this folder as Parquet, unless the folder already exists.

        Files are staged in a hidden sibling folder that is then renamed, so readers never see a
        partial write and retries after a crash are idempotent. `check` can validate the staged rows
        and raise to abort the commit. Like streaming checkpoints, this requires an atomic rename.

        If this folder exists, falls back to the first path in `or_else` that does not. Returns the
        folder written to, or None if all of them already exist.
        """
        staging_folder = self.parent / f"_staged_{uuid.uuid4().hex}"
        try:
            df.write.partitionBy(*partition_by).parquet(staging_folder.path)
            if check:
                check(staging_folder.read(df.schema))
            for target in chain([self], or_else):
                if not target.exists():
                    if not self._file_system.rename(
                        staging_folder._hadoop_path, target._hadoop_path
                    ):
                        raise OSError(
                            f"could not rename {staging_folder.path} to {target.path}"
                        )
                    # If another writer won the race, the staging folder is now hidden in `target`.
                    staging_folder = target / staging_folder.name
                    if not staging_folder.exists():
                        return target
            return None
        finally:
            self._file_system.delete(staging_folder._hadoop_path, True)
