"""Find the rows of a batch that violate the constraints declared in :mod:`shopstrata.tables`.

The four row-level rules are evaluated in a single scan. Foreign key and uniqueness checks depend on
other rows. Every check reports ``(table_name, rule, column_name, row_key)``.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.dates import strict_date
from shopstrata.functions.text import folded
from shopstrata.operators.joins import batch_join, union_all
from shopstrata.tables import (
    DATE,
    MAX_AMOUNT,
    MONEY,
    RFM_SNAPSHOTS,
    SNAPSHOT_KEY,
    TEXT,
    Field,
    Table,
)

ROW_RULES = ("not_null", "width", "domain", "range")
# A row that violates several rules is rejected for the first one in this order.
RULES = (*ROW_RULES, "foreign_key", "unique")


class InvalidScores(ValueError):
    """Raised when a batch of scores contains a null value or a duplicate customer and snapshot date."""


class RuleViolation(NamedTuple):
    rule: str
    column: str
    applies: Column


def uses_default(field: Field) -> Column:
    """Return whether the column was omitted from the input, as opposed to explicitly set to null."""
    return F.expr(
        f"`{field.name}` IS NULL AND array_contains(omitted, '{field.name}') <=> true"
    )


def value_or_default(field: Field) -> Column:
    """Return the field's value, or its default where the column was omitted from the input."""
    value = F.col(field.name)
    if field.default is None:
        return value
    return F.when(uses_default(field), F.lit(field.default).cast(field.type)).otherwise(
        value
    )


def normalize_unique_key(field: Field) -> Column:
    """Return the key for uniqueness checks: ids are unchanged, and text ignores case, accents and padding."""
    return folded(field.name) if field.type == TEXT else F.col(field.name)


def _violation_condition(rule: str, field: Field) -> Column | None:
    """Return the condition under which ``field`` violates ``rule``, or None if the rule does not apply."""
    match rule:
        case "not_null" if field.required:
            return value_or_default(field).isNull()
        case "width" if field.max_length:
            return F.char_length(field.name) > field.max_length
        case "width" if field.type == MONEY:
            return F.abs(field.name) > MAX_AMOUNT
        case "domain" if field.allowed:
            return ~F.col(field.name).isin(*field.allowed)
        case "domain" if field.type == DATE:
            return F.isnotnull(field.name) & strict_date(field.name).isNull()
        case "range" if field.minimum is not None:
            return F.col(field.name) < field.minimum
    return None


def build_row_violations(
    table: Table, rules: Collection[str] = ROW_RULES
) -> list[RuleViolation]:
    """Build the row-level checks in rule order. A missing id is not a violation, because one is generated."""
    conditions = (
        (rule, field.name, _violation_condition(rule, field))
        for rule in rules
        for field in table.fields[1:]
    )
    return [
        RuleViolation(*condition)
        for condition in conditions
        if condition[2] is not None
    ]


def with_exists_flag(
    df: DataFrame, batch: DataFrame, value: Column, lookup_df: DataFrame
) -> DataFrame:
    """Set ``present`` to whether ``value`` occurs in the single column of ``lookup_df``.

    ``df`` is derived from ``batch``. ``lookup_df`` must not contain duplicates.
    """
    lookup_values = lookup_df.toDF("_value").withColumn("_found", F.lit(True))
    keyed = df.withColumn("_value", value)
    profile = batch.select(value.alias("_value"))
    joined = batch_join(
        keyed, lookup_values, "_value", "left", spread_by="row_no", profile=profile
    )
    return joined.withColumn("present", F.isnotnull("_found")).drop("_value", "_found")


def get_existing_values(stored: DataFrame, table: Table, field: Field) -> DataFrame:
    """Return the distinct normalised values already stored in a unique column."""
    values = stored.select(normalize_unique_key(field).alias("value"))
    return values if field.name == table.key else values.distinct()


def _list_violations(
    df: DataFrame, table_name: str, row_key: str, checks: Collection[RuleViolation]
) -> DataFrame:
    structs = (
        F.when(
            c.applies,
            F.expr(f"struct('{c.rule}' AS rule, '{c.column}' AS column_name)"),
        )
        for c in checks
    )
    return (
        df.select(row_key, F.inline(F.array(*structs)))
        .filter("rule IS NOT NULL")
        .select(
            F.lit(table_name).alias("table_name"),
            "rule",
            "column_name",
            F.col(row_key).alias("row_key"),
        )
    )


def _find_orphans(batch: DataFrame, field: Field, parents: DataFrame) -> DataFrame:
    foreign_keys = batch.select("row_no", field.name).dropna()
    return batch_join(
        foreign_keys,
        parents.toDF(field.name),
        field.name,
        "left_anti",
        spread_by="row_no",
    )


def _find_unique_violations(
    batch: DataFrame, field: Field, existing_values: DataFrame
) -> DataFrame:
    batch_values = batch.filter(F.isnotnull(field.name)).select(
        "row_no", normalize_unique_key(field).alias("value")
    )
    duplicate_values = (
        batch_values.groupBy("value").count().filter("count > 1").select("value")
    )
    return batch_join(
        batch_values,
        existing_values.union(duplicate_values),
        "value",
        "left_semi",
        spread_by="row_no",
    )


def violations(
    batches: Mapping[Table, DataFrame],
    stored: Mapping[Table, DataFrame],
    rules: Collection[str] = RULES,
) -> DataFrame:
    """Return every violation of ``rules`` in the batches, one row per batch row, rule and column.

    The batches are validated as if inserted together: an id in one batch satisfies foreign keys in the
    others, and all rows that share a unique value are reported, including the first. ``stored`` is
    only needed for foreign key and uniqueness checks.
    """
    violation_dfs = []
    for table, batch in batches.items():
        check_groups = []
        if checks := build_row_violations(table, rules):
            check_groups.append((batch, checks))
        for field in table.references if "foreign_key" in rules else ():
            parents = stored[field.parent].select(field.parent.key)
            if field.parent in batches:
                parents = parents.union(
                    batches[field.parent].select(field.parent.key).distinct()
                )
            check_groups.append(
                (
                    _find_orphans(batch, field, parents),
                    [RuleViolation("foreign_key", field.name, F.lit(True))],
                )
            )
        for field in table.unique_fields if "unique" in rules else ():
            duplicates = _find_unique_violations(
                batch, field, get_existing_values(stored[table], table, field)
            )
            check_groups.append(
                (duplicates, [RuleViolation("unique", field.name, F.lit(True))])
            )
        violation_dfs += [
            _list_violations(df, table.batch.name, "row_no", checks)
            for df, checks in check_groups
        ]
    return union_all(violation_dfs)


def summarize_violations(
    violations_df: DataFrame, tables: Collection[Table]
) -> DataFrame:
    """Return the violation count, bad row count and first bad row per batch and rule, including rules that passed."""
    table_rule_pairs = (
        violations_df.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit([table.batch.name for table in tables])).alias("table_name")
        )
        .withColumn("rule", F.explode(F.lit(list(RULES))))
    )
    return (
        union_all([violations_df, table_rule_pairs])
        .groupBy("table_name", "rule")
        .agg(
            F.count("row_key").alias("violations"),
            F.count_distinct("row_key").alias("bad_rows"),
            F.min("row_key").alias("first_row"),
        )
    )


def require_complete_scores(scores: DataFrame) -> None:
    """Raise :class:`InvalidScores` if the scores contain a null value or a duplicate customer and snapshot date."""
    has_null = " OR ".join(f"{column} IS NULL" for column in RFM_SNAPSHOTS.columns)
    key_flags = scores.groupBy(SNAPSHOT_KEY).agg(
        F.expr("count(*) > 1 repeated"), F.expr(f"any({has_null}) has_null")
    )
    if (
        bad_row := key_flags.filter("repeated OR has_null")
        .orderBy(SNAPSHOT_KEY)
        .first()
    ):
        reason = "have a null value" if bad_row.has_null else "come more than once"
        raise InvalidScores(
            f"The scores of customer {bad_row.customer_id} for {bad_row.snapshot_date} {reason}."
        )


def score_violations(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return violations of the score history table's constraints: unknown customers and oversized values."""
    require_complete_scores(scores)
    joined = scores.join(
        customers.selectExpr("customer_id", "true known"), "customer_id", "left"
    )
    checks = [
        RuleViolation("foreign_key", "customer_id", F.isnull("known")),
        *build_row_violations(RFM_SNAPSHOTS, ["width"]),
    ]
    return _list_violations(joined, RFM_SNAPSHOTS.name, "customer_id", checks)
