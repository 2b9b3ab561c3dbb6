"""Warehouse tables in a catalog namespace, written through atomic, idempotent commits."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ordertide.sources.commits import append_batch, get_covering_folders
from ordertide.sources.folders import Folder

DEFAULT_NAMESPACE = "db"

Check = Callable[[DataFrame], None]


class Warehouse(ABC):
    """Opens `namespace`, creating it if needed. Data and checkpoints are stored under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ):
        self.spark = spark
        self.namespace = namespace
        self.folder = Folder(spark, root).absolute() / namespace
        self._create_namespace()

    def full_name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def namespaces(self) -> list[str]:
        """List the namespaces in this warehouse's catalog."""
        catalog, _, _ = self.namespace.rpartition(".")
        df = self.spark.sql(
            f"SHOW NAMESPACES IN {catalog}" if catalog else "SHOW NAMESPACES"
        )
        return sorted(row.namespace for row in df.collect())

    def table_names(self) -> list[str]:
        """List the tables registered in this namespace."""
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(?)", [self.namespace]
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def table(self, table: str) -> DataFrame:
        """Read all committed rows, including those written by other applications."""
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def add_column(self, table: str, column: str, data_type: str) -> None:
        """Add a column to an append-only table if it is missing. It is null in existing rows."""
        if column.lower() not in (name.lower() for name in self.table(table).columns):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMN `{column}` {data_type}"
            )

    def _create_namespace(self) -> None:
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [self.namespace])

    @abstractmethod
    def create_table(self, table: str, schema: str) -> None:
        """Create an empty, unpartitioned append-only table if it does not exist."""

    @abstractmethod
    def append(
        self, table: str, rows: DataFrame, commit: str, batch_id: int | None = None
    ) -> None:
        """Append `rows` atomically, unless the table already has this commit.

        A stream uses a single commit name with increasing batch ids. The rows are always evaluated;
        otherwise a stateful stream would not persist its state for a replayed batch.
        """

    @abstractmethod
    def committed(self, table: str, commit: str) -> DataFrame:
        """Return the rows added by a commit with no batch id, or no rows if it does not exist."""

    @abstractmethod
    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Atomically overwrite a table and return it. If `check` raises, nothing changes."""


class ParquetWarehouse(Warehouse):
    """Plain Parquet tables, for clusters that have no table format installed.

    An append-only table is a directory of commits. An overwritten table is a view over its latest
    numbered version; older versions are retained for in-flight queries.

    `table` reads compacted streaming commits, whereas reading via the catalog lists every commit.
    """

    def table_names(self) -> list[str]:
        return [
            name for name in super().table_names() if not re.search("__v[0-9]+$", name)
        ]

    def create_table(self, table: str, schema: str) -> None:
        location = self.folder / table
        location.create()
        self._register(table, schema, location, "OPTIONS (recursiveFileLookup true)")

    def table(self, table: str) -> DataFrame:
        paths = self._parts(table)
        if not paths or self._last_version(table):
            return super().table(table)
        return self.spark.read.schema(self._appended_schema(table)).parquet(*paths)

    def append(
        self, table: str, rows: DataFrame, commit: str, batch_id: int | None = None
    ) -> None:
        folder = self.folder / table / commit
        rows = rows.to(self._appended_schema(table))
        if batch_id is None:
            folder.write_once(rows)
        else:
            append_batch(folder, batch_id, rows)

    def committed(self, table: str, commit: str) -> DataFrame:
        folder = self.folder / table / commit
        table_df = self.table(table)
        return folder.read(table_df.schema) if folder.exists() else table_df.limit(0)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Publish a new version. Concurrent calls each write their own; the last to finish wins."""
        candidates = (
            self.folder / table / f"v{n}" for n in count(self._last_version(table) + 1)
        )
        version = next(candidates).write_once(rows, partition_by, check, candidates)
        return self.spark.table(self._switch(table, version, rows.schema, partition_by))

    def recover_tables(self) -> None:
        """Register stored tables in the catalog, which starts empty if there is no metastore."""
        for table in set(self.folder.children()) - set(self.table_names()):
            location = self.folder / table
            if latest_version := self._last_version(table):
                version = location / f"v{latest_version}"
                if entries := version.children():
                    partition_by = {
                        entry.split("=")[0] for entry in entries if "=" in entry
                    }
                    schema = self.spark.read.parquet(version.path).schema
                    self._switch(table, version, schema, sorted(partition_by))
            elif paths := self._parts(table):
                schema = self.spark.read.parquet(*paths, mergeSchema=True).schema
                self.create_table(table, schema.toDDL())

    def _create_namespace(self) -> None:
        """Create the namespace in a separate directory, since dropping it deletes its location."""
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :folder",
            {"namespace": self.namespace, "folder": (self.folder / "_managed").path},
        )

    def _parts(self, table: str) -> list[str]:
        location = self.folder / table
        commits = (location / name for name in location.children())
        return [
            folder.path for commit in commits for folder in get_covering_folders(commit)
        ]

    def _appended_schema(self, table: str) -> StructType:
        """Get an append-only table's schema from the catalog to avoid listing every commit."""
        name = self.full_name(table)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        if "recursiveFileLookup" not in metadata.get("storage_properties", {}):
            raise ValueError(
                f"{name} is not a folder of commits, so it cannot be appended to"
            )
        if Folder(self.spark, metadata["location"]).absolute() != self.folder / table:
            raise ValueError(
                f"{name} lies at {metadata['location']}, outside this warehouse"
            )
        columns = (
            f"`{column['name']}` {column['type']['name']}"
            for column in metadata["columns"]
        )
        return StructType.fromDDL(", ".join(columns))

    def _last_version(self, table: str) -> int:
        names = (self.folder / table).children()
        return max(
            (int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)),
            default=0,
        )

    def _switch(
        self,
        table: str,
        version: Folder,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> str:
        """Register a version, point the view at it if it is the latest, and return its full name."""
        view_name = self.full_name(table)
        version_table = f"{table}__{version.name}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._register(
            version_table, schema.toNullable().toDDL(), version, partition_clause
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.full_name(version_table))
        # CREATE OR REPLACE is not atomic: the view would briefly be missing.
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} AS TABLE {self.full_name(version_table)}"
        )
        if version.name == f"v{self._last_version(table)}" != "v1":
            self.spark.sql(
                f"ALTER VIEW {view_name} AS TABLE {self.full_name(version_table)}"
            )
        return self.full_name(version_table)

    def _register(
        self, table: str, schema: str, location: Folder, table_clauses: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({schema}) "
            f"USING parquet {table_clauses} LOCATION ?",
            [location.path],
        )


class IcebergWarehouse(Warehouse):
    """Apache Iceberg tables. Needs the Iceberg runtime jar; `namespace` is like "iceberg.db"."""

    COMMIT_PROPERTY = "ordertide-commit"

    @staticmethod
    def rest_catalog_settings(catalog: str, uri: str, root: str) -> dict[str, str]:
        """Return the Spark settings that configure `catalog` as an Iceberg REST catalog."""
        prefix = f"spark.sql.catalog.{catalog}"
        return {
            prefix: "org.apache.iceberg.spark.SparkCatalog",
            f"{prefix}.type": "rest",
            f"{prefix}.uri": uri,
            f"{prefix}.warehouse": root,
        }

    def create_table(self, table: str, schema: str) -> None:
        name = self.full_name(table)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING iceberg")

    def append(
        self, table: str, rows: DataFrame, commit: str, batch_id: int | None = None
    ) -> None:
        commit = commit if batch_id is None else f"{commit}-{batch_id}"
        if self._snapshots(table, commit).isEmpty():
            writer = rows.writeTo(self.full_name(table))
            writer.option(f"snapshot-property.{self.COMMIT_PROPERTY}", commit).append()
        else:
            rows.write.format("noop").mode("append").save()

    def committed(self, table: str, commit: str) -> DataFrame:
        snapshot = self._snapshots(table, commit).first()
        if snapshot is None:
            return self.table(table).limit(0)
        bounds = {
            "start-snapshot-id": snapshot.parent_id,
            "end-snapshot-id": snapshot.snapshot_id,
        }
        options = (
            bounds if snapshot.parent_id else {"versionAsOf": snapshot.snapshot_id}
        )
        return self.spark.read.options(**options).table(self.full_name(table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        if check:
            check(rows)
        writer = rows.writeTo(self.full_name(table)).using("iceberg")
        (
            writer.partitionedBy(*partition_by) if partition_by else writer
        ).createOrReplace()
        return self.table(table)

    def _snapshots(self, table: str, commit: str) -> DataFrame:
        matches_commit = col("summary")[self.COMMIT_PROPERTY] == commit
        return self.table(f"{table}.snapshots").filter(matches_commit)
