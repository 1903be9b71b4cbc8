"""Validate incoming batches and assign ids to the accepted rows.

A validated batch contains the original rows plus a ``reason`` column with the first rule that each row
violates. ``reason`` is null for accepted rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.dates import strict_date
from shopstrata.operators.checks import (
    normalize_unique_key,
    build_row_violations,
    get_existing_values,
    uses_default,
    value_or_default,
    with_exists_flag,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import with_global_row_number
from shopstrata.session import materialise, run_concurrently
from shopstrata.tables import DATE, Field, Table


def fill_defaults(batch: DataFrame, table: Table) -> DataFrame:
    """Apply column defaults, returning the columns that define one and the number of defaults used per row."""
    fields = table.defaulted_fields
    defaults_used = sum(uses_default(field).cast("int") for field in fields)
    return batch.select(
        "row_no",
        *(value_or_default(field).alias(field.name) for field in fields),
        defaults_used.alias("defaults_used")
    )


def assign_ids(
    batch: DataFrame, key: str, stored: DataFrame, accepted: Column
) -> DataFrame:
    """Add ``stored_id`` to accepted rows, using the supplied id or generating one if it is missing.

    Generated ids are consecutive in ``row_no`` order and start above the highest stored or accepted id,
    so assignment is deterministic. Only rows that need an id are sorted. ``batch`` is read
    several times, so it should be a stored or materialised table.
    """
    needs_id = accepted & F.isnull(key)
    numbered_df, (max_id,) = run_concurrently(
        batch.sparkSession,
        lambda: with_global_row_number(batch.filter(needs_id), ["row_no"], "stored_id"),
        stored.select(key)
        .union(batch.filter(accepted).select(key))
        .agg(F.max(key))
        .first,
    )
    remaining_df = batch.filter(~needs_id).withColumn(
        "stored_id", F.when(accepted, F.col(key))
    )
    return remaining_df.unionByName(
        numbered_df.withColumn("stored_id", F.col("stored_id") + (max_id or 0))
    )


def first_row_violation(table: Table) -> Column:
    """Return the first row-level rule that a batch row violates, or null if there is none."""
    return F.coalesce(
        *(
            F.when(violation.applies, violation.rule)
            for violation in build_row_violations(table)
        )
    )


def reject_where(validated_df: DataFrame, rule: str, condition: Column) -> DataFrame:
    """Set ``reason`` to ``rule`` for rows that match ``condition`` and are not already rejected."""
    return validated_df.withColumn(
        "reason", F.coalesce("reason", F.when(condition, rule))
    )


def _validate_except_uniqueness(
    batch: DataFrame, table: Table, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate the batch against all constraints except uniqueness."""
    validated_df = batch.withColumn("reason", first_row_violation(table))
    for field in table.references:
        validated_df = with_exists_flag(
            validated_df,
            batch,
            F.col(field.name),
            stored[field.parent].select(field.parent.key),
        )
        validated_df = reject_where(validated_df, "foreign_key", ~F.col("present"))
    return validated_df.drop("present")


def _reject_existing_values(
    validated_df: DataFrame, batch: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    for field in table.unique_fields:
        validated_df = with_exists_flag(
            validated_df,
            batch,
            normalize_unique_key(field),
            get_existing_values(stored, table, field),
        )
        validated_df = reject_where(validated_df, "unique", F.col("present"))
    return validated_df.drop("present")


def _reject_batch_duplicates(
    validated_df: DataFrame, batch: DataFrame, field: Field, rivals: DataFrame
) -> DataFrame:
    unique_key = normalize_unique_key(field).alias("_value")
    duplicate_keys = (
        rivals.filter(F.isnotnull(field.name))
        .groupBy(unique_key)
        .agg(F.min("row_no").alias("_first"), F.count("*").alias("claims"))
        .filter("claims > 1")
        .drop("claims")
    )
    joined_df = lookup_join(
        validated_df.select("*", unique_key),
        duplicate_keys,
        "_value",
        "left",
        spread_by="row_no",
        profile=batch.select(unique_key),
    )
    return reject_where(joined_df, "unique", F.expr("row_no > _first")).drop(
        "_value", "_first"
    )


def validate(
    batch: DataFrame, table: Table, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate a batch against all constraints and assign a ``stored_id`` to each accepted row.

    If rows that pass the other rules share a unique key, the one with the lowest ``row_no`` takes
    precedence. ``stored`` contains the target table and its parent tables. The result is materialised.
    """
    prevalidated_df = _validate_except_uniqueness(batch, table, stored)
    # The duplicate check below reads this again, so materialise it to avoid repeating the foreign key lookups.
    prevalidated_df = (
        materialise(prevalidated_df, "screened")
        if table.references
        else prevalidated_df
    )
    validated_df = _reject_existing_values(prevalidated_df, batch, table, stored[table])
    for field in table.unique_fields:
        validated_df = _reject_batch_duplicates(
            validated_df, batch, field, rivals=prevalidated_df.filter("reason IS NULL")
        )
    return assign_ids(
        materialise(validated_df, "verdict"),
        table.key,
        stored[table],
        accepted=F.isnull("reason"),
    )


def typed_values(table: Table) -> dict[str, Column]:
    """Map each table column to an expression for the typed value to store from an accepted batch row."""
    return {
        f.name: strict_date(f.name) if f.type == DATE else value_or_default(f)
        for f in table.fields
    }


def get_accepted_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return ``row_no`` and the table's typed columns for accepted rows, with defaults and generated ids applied."""
    column_exprs = typed_values(table)
    if "stored_id" in validated_df.columns:
        column_exprs[table.key] = F.col("stored_id")
    return (
        validated_df.filter("reason IS NULL")
        .withColumns(column_exprs)
        .select("row_no", *table.columns)
    )


def rejected_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the rejected rows with their original values and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(table.quarantine.columns)
