"""A folder of Parquet tables with atomic multi-table commits.

Plain Parquet has no cross-table transactions, and an overwrite deletes the old rows before the new ones are durable.
Each write therefore goes to a new subfolder, a *part*, and ``publish`` commits a small versioned manifest that lists
each table's parts. Readers use the latest manifest. A job that fails before publishing has no visible effect, and
published data is never modified or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milewatt.sources.filesystem import FileSystem
from milewatt.workspace import empty_table, run_concurrently


class Store:
    """The latest published snapshot of the tables under ``root``, plus this instance's unpublished writes.

    Attributes:
        version: The latest published version, or 0 if nothing has been published.
        batch_id: The ID of the last micro-batch published by a stream, or -1 if there is none.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self.version = self._newest_version()
        manifest = (
            json.loads(self._files.read_text(self._listing_path(self.version)))
            if self.version
            else {}
        )
        self.batch_id: int = manifest.get("batch_id", -1)
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are consecutive from 1, so exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._listing_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    @classmethod
    def create(cls, spark: SparkSession, root: str, replace: bool = False) -> "Store":
        """Create an empty store. Raises ``FileExistsError`` if ``root`` has published data, unless ``replace``."""
        store = cls(spark, root)
        if store.version and not replace:
            raise FileExistsError(f"{root} already holds published tables")
        store._tables = {}
        return store

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def parts(self, table: str) -> list[str]:
        """Return the table's part folders relative to the root, oldest first."""
        return list(self._tables[table]["parts"]) if table in self else []

    def schema(self, table: str) -> StructType:
        """Return the table's stored schema."""
        if table not in self:
            raise KeyError(f"{self.root} has no table {table!r}")
        return StructType.fromJson(self._tables[table]["schema"])

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given parts of it."""
        schema = self.schema(table)
        paths = [
            f"{self.root}/{part}"
            for part in (self.parts(table) if parts is None else parts)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*paths).drop("stored_part")

    def check_schema(self, table: str, rows: DataFrame) -> None:
        """Raise ``ValueError`` unless the rows have the table's columns and types."""
        if rows.schema.simpleString() != self.schema(table).simpleString():
            raise ValueError(
                f"The new rows differ from table {table!r} in their columns or types"
            )

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table, {"schema": schema.jsonValue(), "parts": []})

    def clear(self, table: str) -> None:
        """Truncate a table. DataFrames previously read from it remain valid."""
        self._tables[table] = {"schema": self.schema(table).jsonValue(), "parts": []}

    def write(
        self,
        table: str,
        rows: DataFrame,
        keep: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, retaining the existing parts listed in ``keep``.

        With ``partition_by``, each value of that column becomes a separate part, which enables partition pruning.
        """
        if keep:
            self.check_schema(table, rows)
        part = f"{table}/stored_part={uuid4().hex}"
        folder = f"{self.root}/{part}"
        rows.write.parquet(folder, partitionBy=partition_by)
        new_parts = [part]
        if partition_by:
            new_parts = [
                f"{part}/{name}"
                for name in self._files.names(folder)
                if name.startswith(f"{partition_by}=")
            ]
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "parts": [*keep, *new_parts],
        }

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.write(table, rows, keep=self.parts(table))

    def accumulate(
        self,
        table: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows with incremental compaction, for tables that are frequently appended to and read.

        The n-th append merges as many of the latest parts as n has trailing zero bits, like the carry of a binary
        counter. This keeps about log2(n) parts and rewrites each row at most that many times. ``combine`` can
        deduplicate or aggregate the rows being merged. Empty input writes nothing.
        """
        self.declare(table, rows.schema)
        if rows.isEmpty():
            return
        append_count = self._tables[table].get("additions", 0) + 1
        num_to_merge = (append_count & -append_count).bit_length() - 1
        parts = self.parts(table)
        num_to_keep = max(len(parts) - num_to_merge, 0)
        merged_df = (
            rows.unionByName(self.read(table, parts[num_to_keep:]))
            if num_to_merge
            else rows
        )
        self.write(
            table,
            combine(merged_df) if combine else merged_df,
            keep=parts[:num_to_keep],
        )
        self._tables[table]["additions"] = append_count

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, table, rows) for table, rows in tables.items()],
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.append, table, rows) for table, rows in tables.items()],
        )

    def accumulate_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently, with incremental compaction."""
        run_concurrently(
            self.spark,
            [partial(self.accumulate, table, rows) for table, rows in tables.items()],
        )

    def publish(self) -> None:
        """Commit all pending writes atomically. Raises ``FileExistsError`` if another writer published first.

        Where a rename can overwrite, as on local disks and object stores, two writers that publish simultaneously
        may both succeed, and one commit is then lost. Run one writer per folder.
        """
        version = self.version + 1
        manifest = {
            "version": version,
            "batch_id": self.batch_id,
            "tables": self._tables,
        }
        self._files.create_text(self._listing_path(version), json.dumps(manifest))
        self.version = version

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view, named ``prefix`` plus the table name."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(prefix + table)


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> Store:
    """Write the tables under ``root`` and publish them atomically, leaving other tables unchanged."""
    store = Store(next(iter(tables.values())).sparkSession, root)
    store.write_all(tables)
    store.publish()
    return store
