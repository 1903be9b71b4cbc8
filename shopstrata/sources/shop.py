"""Data sources for the shop's five tables, including a reader for Parquet exports."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from shopstrata import tables
from shopstrata.session import resolve_hadoop_path
from shopstrata.tables import Table


class Shop(ABC):
    """Interface that lets jobs read the shop's tables independently of the storage backend."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""

    def empty(self, table: Table) -> DataFrame:
        return self.spark.range(1).filter("false").select().to(table.schema)

    def read_all(self, *selected_tables: Table) -> dict[Table, DataFrame]:
        return {
            table: self.read(table) for table in selected_tables or tables.SHOP_TABLES
        }

    def register_shop_views(self, *selected_tables: Table) -> None:
        """Register the current state of the tables as temporary views named ``shop_<table>``."""
        for table, df in self.read_all(*selected_tables).items():
            df.createOrReplaceTempView(f"shop_{table.name}")

    def has(self, table: Table) -> bool:
        return table in tables.SHOP_TABLES

    def source_of(self, table: Table) -> Shop:
        """Return the underlying source that stores ``table``."""
        return self

    @property
    def categories(self) -> DataFrame:
        return self.read(tables.CATEGORIES)

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(tables.ORDERS)

    @property
    def order_lines(self) -> DataFrame:
        return self.read(tables.ORDER_LINES)

    @property
    def lookup_responses(self) -> DataFrame:
        return self.read(tables.LOOKUP_RESPONSES)


class OverlaySource(Shop):
    """Read each table from the primary source, or from the fallback source if it is missing there."""

    def __init__(self, primary: Shop, fallback: Shop) -> None:
        self.spark = primary.spark
        self._upper, self._lower = primary, fallback

    def source_of(self, table: Table) -> Shop:
        return (self._upper if self._upper.has(table) else self._lower).source_of(table)

    def read(self, table: Table) -> DataFrame:
        return self.source_of(table).read(table)


class Export(Shop):
    """An export directory with one Parquet file, or directory of files, per table.

    The five shop tables are named ``shop_<table>.parquet``, unvalidated batches
    ``new_<table>.parquet``, and feeds ``<feed>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _stem(self, table: Table) -> str:
        prefix = "shop_" if table in tables.SHOP_TABLES else ""
        return f"{self.folder}/{prefix}{table.name}"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self._stem(table)}.parquet"
        )

    def has(self, table: Table) -> bool:
        fs, path = resolve_hadoop_path(self.spark, f"{self._stem(table)}.parquet")
        return fs.exists(path)

    def landed(self, table: Table) -> DataFrame:
        """Return the rows currently available to a stream of ``table``, or an empty DataFrame if no files exist yet."""
        return self.read(table) if self.has(table) else self.empty(table)

    def stream(self, table: Table, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A literal path must be a directory, whereas a glob also matches a single file.
        return reader.parquet(f"{self._stem(table)}.{{parquet}}")

    def batches(self, *selected_tables: Table) -> dict[Table, DataFrame]:
        """Return the unvalidated batches, keyed by target table."""
        return {
            table: self.read(table.batch)
            for table in selected_tables or tables.BATCH_TABLES
        }

    @property
    def order_changes(self) -> DataFrame:
        return self.read(tables.ORDER_CHANGES)

    @property
    def external_catalog(self) -> DataFrame:
        return self.read(tables.EXTERNAL_CATALOG)
