"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory is not atomic: a job that fails midway leaves a partial table. Every
write therefore goes to a new directory, and a small commit file then lists the directories that make
up each table. Readers only see the data referenced by the latest commit file.

A table consists of named *parts*, such as a snapshot date or a batch. Rewriting a part replaces it
without affecting the other parts, which makes reruns idempotent. Data files are never deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstrata.session import resolve_hadoop_path, run_concurrently, create_temp_dir
from shopstrata.sources.shop import Shop
from shopstrata.tables import Table

BASE_PART = "base"

#: A function that writes a DataFrame to a new directory.
WriteFn = Callable[[DataFrame, str], None]


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if explicitly set, otherwise zstd for its smaller files."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, compression=get_compression_codec(rows.sparkSession))


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. None of the transaction's writes are visible; retry it."""


class WarehouseVersion(Shop):
    """A snapshot of the warehouse, pinned to the latest commit at construction time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        escaped_root = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", root)
        fs, pattern = resolve_hadoop_path(
            spark, f"{escaped_root}/commits/{'[0-9]' * 10}.json"
        )
        sorted_commits = fs.globStatus(pattern)
        self.number = (
            int(sorted_commits[-1].getPath().getName().removesuffix(".json"))
            if sorted_commits
            else 0
        )
        self._tables: dict[str, dict] = self._read_commit() if self.number else {}

    def _commit_file(self, number: int) -> str:
        return f"{self.root}/commits/{number:010d}.json"

    def _read_commit(self) -> dict[str, dict]:
        fs, path = resolve_hadoop_path(self.spark, self._commit_file(self.number))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def is_latest(self) -> bool:
        """Return whether this is the latest version, without listing all commits."""
        fs, current_path = resolve_hadoop_path(
            self.spark, self._commit_file(self.number)
        )
        _, next_path = resolve_hadoop_path(
            self.spark, self._commit_file(self.number + 1)
        )
        return fs.exists(current_path) and not fs.exists(next_path)

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> Table:
        """Return the table definition for ``name``, using its stored schema."""
        return Table.from_schema(
            name, StructType.fromJson(self._tables[name]["schema"])
        )

    def parts(self, table: Table) -> dict[str, list[str]]:
        """Map each part of ``table`` to its Parquet directories."""
        parts = self._tables.get(table.name, {}).get("parts", {})
        return {
            part: [f"{self.root}/{folder}" for folder in folders]
            for part, folders in parts.items()
        }

    def has(self, table: Table) -> bool:
        return bool(self.parts(table))

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given ``parts``. Missing tables and parts are treated as empty."""
        part_paths = self.parts(table)
        paths = [
            path
            for part in (part_paths if parts is None else parts)
            for path in part_paths.get(part, [])
        ]
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else self.empty(table)
        )


class Transaction(WarehouseVersion):
    """A pending warehouse version. It reads its own writes, which become visible to others on ``commit``.

    When used as a context manager, it commits on exit unless the block raises.
    """

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def _parts_of(self, table: Table) -> dict[str, list[str]]:
        return self._tables.setdefault(
            table.name, {"schema": table.schema.jsonValue(), "parts": {}}
        )["parts"]

    def put(
        self,
        table: Table,
        rows: DataFrame,
        part: str,
        write_fn: WriteFn = _write_parquet,
    ) -> None:
        """Write ``rows`` to the table as ``part``, replacing any existing part with that name."""
        folder = f"tables/{table.name}/{uuid.uuid4().hex}"
        write_fn(rows.select(table.columns).to(table.schema), f"{self.root}/{folder}")
        self._parts_of(table)[part] = [folder]

    def put_all(self, table_dfs: Mapping[Table, DataFrame], part: str) -> None:
        """Call ``put`` for multiple tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.put, table, df, part) for table, df in table_dfs.items()),
        )

    def put_split(
        self, table: Table, rows: DataFrame, write_fn: WriteFn, extend: bool = False
    ) -> list[str]:
        """Write ``rows`` as multiple parts and return the part names.

        ``write_fn`` must add a ``part`` column and partition by it. Existing parts with the same names
        are replaced, or appended to if ``extend`` is set.
        """
        folder = f"tables/{table.name}/{uuid.uuid4().hex}"
        write_fn(rows.select(table.columns).to(table.schema), f"{self.root}/{folder}")
        fs, path = resolve_hadoop_path(self.spark, f"{self.root}/{folder}")
        entries = [entry.getPath().getName() for entry in fs.listStatus(path)]
        part_names = [
            entry.removeprefix("part=")
            for entry in entries
            if entry.startswith("part=")
        ]
        parts = self._parts_of(table)
        for name in part_names:
            parts[name] = [
                *(parts.get(name, []) if extend else []),
                f"{folder}/part={name}",
            ]
        return part_names

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite each table with its DataFrame, which may be derived from the table's previous contents."""
        self.drop(*table_dfs)
        self.put_all(table_dfs, BASE_PART)

    def drop(self, *tables: Table) -> None:
        for table in tables:
            self._tables.pop(table.name, None)

    def drop_parts(self, table: Table, parts: Collection[str]) -> None:
        for part in parts:
            del self._parts_of(table)[part]

    def commit(self) -> None:
        """Publish all writes atomically by renaming a fully written staging file to the next commit file.

        Simultaneous commits are only detected on file systems where a rename fails if the destination
        exists, such as HDFS.
        """
        fs, staging_path = resolve_hadoop_path(
            self.spark, f"{self.root}/drafts/{uuid.uuid4().hex}.json"
        )
        _, commit_path = resolve_hadoop_path(
            self.spark, self._commit_file(self.number + 1)
        )
        stream = fs.create(staging_path, False)
        try:
            stream.write(json.dumps(self._tables, sort_keys=True).encode())
        finally:
            stream.close()
        fs.mkdirs(commit_path.getParent())
        if fs.exists(commit_path) or not fs.rename(staging_path, commit_path):
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job after version {self.number}."
            )
        self.number += 1


class Warehouse(Shop):
    """A single-writer directory of tables. ``root`` defaults to an application-scoped temporary directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_temp_dir(spark, "warehouse")
        )

    def current(self) -> WarehouseVersion:
        return WarehouseVersion(self.spark, self.root)

    def change(self) -> Transaction:
        return Transaction(self.spark, self.root)

    def has(self, table: Table) -> bool:
        return self.current().has(table)

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        return self.current().read(table, parts)

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in one commit."""
        with self.change() as txn:
            txn.replace(table_dfs)

    def publish(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite named outputs, such as reports, in one commit and return the stored tables."""
        table_dfs = {
            Table.from_schema(name, df.schema): df for name, df in outputs.items()
        }
        self.replace(table_dfs)
        return {
            table.name: df for table, df in self.current().read_all(*table_dfs).items()
        }

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, as of the latest commit."""
        version = self.current()
        version.register_shop_views()
        for name in version.table_names:
            version.read(version.table(name)).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted directories for a retention job to delete.

        The result includes the uncommitted output of running jobs, so only call this between runs.
        """
        version = self.current()
        parts = [
            part
            for name in version.table_names
            for part in version.parts(version.table(name)).values()
        ]
        referenced = {
            re.sub("/part=[^/]*$", "", folder) for part in parts for folder in part
        }
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.root}/tables/*/*")
        paths = [entry.getPath() for entry in fs.globStatus(pattern)]
        return sorted(
            {
                f"{self.root}/tables/{p.getParent().getName()}/{p.getName()}"
                for p in paths
            }
            - referenced
        )
