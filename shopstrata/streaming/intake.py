"""Validate streaming rows, ingesting the valid ones and quarantining the rest.

Both outputs are partitions of one directory written by Spark's Parquet sink. The sink's metadata log
commits each micro-batch to both atomically and prevents duplicates when a batch is replayed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.checks import normalize_unique_key, get_existing_values
from shopstrata.operators.loading import first_row_violation, reject_where, typed_values
from shopstrata.session import resolve_hadoop_path
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.sink import start
from shopstrata.streaming.standing import join_static
from shopstrata.tables import ID, TEXT, Field, Table


@dataclass(frozen=True)
class IngestedTable:
    """Rows ingested for ``table`` from a stream that uses its batch schema."""

    warehouse: Warehouse
    table: Table

    @property
    def folder(self) -> str:
        return f"{self.warehouse.root}/intake/{self.table.name}"

    @property
    def _judged(self) -> Table:
        raw = Field("sent", self.table.quarantine.schema)
        return Table(
            f"judged_{self.table.name}",
            Field("row_no", ID),
            *self.table.fields,
            raw,
            Field("verdict", TEXT),
        )

    def follow(
        self,
        stream: DataFrame,
        shop: Shop,
        every: str | None = None,
        profile: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start a stateless query that validates each row against the shop's tables as of query start.

        Rows are checked for conflicts only with stored rows, never with each other, and no ids are
        assigned. See :func:`join_static` for ``profile``.
        """
        validated = self.judge(stream, shop, profile)
        writer = (
            validated.writeStream.format("parquet")
            .partitionBy("verdict")
            .option("path", self.folder)
        )
        return start(writer, self.warehouse, f"landed_{self.table.name}", every)

    def judge(
        self, df: DataFrame, shop: Shop, profile: DataFrame | None = None
    ) -> DataFrame:
        """Validate each row and set its ``verdict`` to 'landed' or 'quarantined'.

        Valid rows get typed values; invalid rows keep their raw input in ``sent``.
        """
        table = self.table
        lookups = [
            ("foreign_key", f, shop.read(f.parent).select(f.parent.key))
            for f in table.references
        ]
        lookups += [
            ("unique", f, get_existing_values(shop.read(table), table, f))
            for f in table.unique_fields
        ]

        validated = df.withColumn("reason", first_row_violation(table))
        for rule, field, existing_values in lookups:
            join_key = normalize_unique_key(field).alias("value")
            lookup_df = existing_values.toDF("value").withColumn("present", F.lit(True))
            profile_keys = None if profile is None else profile.select(join_key)
            validated = validated.select("*", join_key)
            validated = join_static(
                validated,
                lookup_df,
                "value",
                "left",
                spread_by="row_no",
                profile=profile_keys,
            )
            violates_rule = (
                F.isnotnull("present") if rule == "unique" else F.isnull("present")
            )
            validated = reject_where(validated, rule, violates_rule).drop(
                "value", "present"
            )

        is_valid = F.isnull("reason")
        return validated.select(
            "row_no",
            *(
                F.when(is_valid, value).alias(name)
                for name, value in typed_values(table).items()
            ),
            F.when(~is_valid, F.struct(*table.quarantine.columns)).alias("sent"),
            F.when(is_valid, "landed").otherwise("quarantined").alias("verdict"),
        )

    def landed(self) -> DataFrame:
        """Return ``row_no`` and the typed columns of all valid rows so far, with defaults applied."""
        return self._read("landed").select("row_no", *self.table.columns)

    def quarantined(self) -> DataFrame:
        """Return all rejected rows so far, with their raw values and rejection ``reason``."""
        return self._read("quarantined").select("sent.*")

    def _read(self, verdict: str) -> DataFrame:
        spark = self.warehouse.spark
        fs, path = resolve_hadoop_path(spark, self.folder)
        if not fs.exists(path):
            return self.warehouse.empty(self._judged)
        return (
            spark.read.schema(self._judged.schema)
            .parquet(self.folder)
            .filter(F.col("verdict") == verdict)
        )
