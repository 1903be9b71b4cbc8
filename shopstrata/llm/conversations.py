"""Group conversation rows into ordered arrays of turns, keeping the size of each array bounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import with_global_row_number
from shopstrata.session import materialise

TURNS_PER_PART = 1024

_TURN_COLUMNS = ["turn", "role", "text"]


def conversation_key() -> Column:
    """Return ``conv_id`` as a null-safe join key."""
    return F.struct("conv_id").alias("key")


def split_into_parts(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return one row per ``conv_id`` and zero-based ``part``, with the number of ``parts`` and the part's ``turns``.

    ``df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are sorted by
    number, nulls first, then by role and text. Duplicate rows are kept. A null role or text becomes an empty
    string, invalid UTF-8 bytes become U+FFFD, and all rows with a null ID form one conversation.

    Only conversations with more than ``turns_per_part`` rows are split. Their rows are numbered by a
    distributed sort, so no single task has to hold the whole conversation.
    """
    text_columns = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    df = df.select(
        "conv_id", conversation_key(), F.col("turn").cast("long"), *text_columns
    )
    df, turns = df.withColumn("draw", F.hash(*_TURN_COLUMNS)), F.sort_array(
        F.collect_list(F.struct(*_TURN_COLUMNS))
    ).alias("turns")

    def aggregate_single_part(short_rows: DataFrame) -> DataFrame:
        return (
            short_rows.groupBy("conv_id")
            .agg(turns)
            .selectExpr("conv_id", "0L part", "1L parts", "turns")
        )

    long_convs = materialise(
        df.groupBy("conv_id").count().filter(F.col("count") > turns_per_part),
        "conversations",
    )
    if long_convs.isEmpty():
        return aggregate_single_part(df)

    long_convs = long_convs.select(conversation_key())
    short_rows, long_rows = (
        lookup_join(df, long_convs, "key", how, spread_by="draw")
        for how in ("left_anti", "left_semi")
    )
    long_rows = materialise(
        long_rows.withColumn("row", F.monotonically_increasing_id()), "turns"
    )
    numbered = with_global_row_number(long_rows, ["conv_id", *_TURN_COLUMNS, "row"])
    agg_exprs = F.expr("min(position) first"), F.expr(
        f"ceil(count(*) / {turns_per_part}) parts"
    )
    parts = lookup_join(
        numbered, numbered.groupBy("key").agg(*agg_exprs), "key", spread_by="position"
    )
    parts = parts.groupBy(
        "conv_id", F.expr(f"(position - first) DIV {turns_per_part} part"), "parts"
    ).agg(turns)
    return aggregate_single_part(short_rows).unionByName(parts)


def hash_if_single_part(text: Column) -> Column:
    """Prepare a part for :func:`digest`: hash its text if it is the only part, otherwise pass the text through."""
    return F.when(F.col("parts") == 1, _sha256(text)).otherwise(text)


def digest(column: str) -> Column:
    """Aggregate :func:`hash_if_single_part` values into the SHA-256 of a conversation's concatenated text.

    Spark cannot hash incrementally, so this does collect all parts of a long conversation in one task.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", column)))[column]
    concatenated = F.array_join(sorted_parts, "")
    return (
        F.when(F.max("parts") == 1, concatenated)
        .otherwise(_sha256(concatenated))
        .alias(column)
    )


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
