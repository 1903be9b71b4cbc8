"""Keep stored tables consistent: derived totals, change log merges, restricted deletes and integrity audits."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, line_amount_cents, cents_to_money, total
from shopstrata.functions.text import folded
from shopstrata.operators.checks import build_row_violations
from shopstrata.operators.joins import get_latest_per_key, lookup_join, union_all
from shopstrata.operators.rfm import customer_measures
from shopstrata.session import materialise
from shopstrata.tables import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Table,
)

CHANGE_ORDER = ["changed_at", "change_id"]


def _compute_line_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        total(line_amount_cents()).alias("line_total"), F.count("*").alias("lines")
    )


def recompute_order_totals(orders: DataFrame, *line_dfs: DataFrame) -> DataFrame:
    """Recompute each order's total as the sum of its lines, or 0 if it has none.

    ``correction`` is the recomputed total minus the stored total. Lines may be split across several
    DataFrames. Each is aggregated separately, so one that is bucketed like ``orders`` needs no shuffle.
    """
    order_totals = orders.withColumn("cents", F.lit(0))
    for lines in line_dfs:
        subtotals = lines.groupBy("order_id").agg(
            F.sum(line_amount_cents()).alias("added")
        )
        order_totals = order_totals.join(subtotals, "order_id", "left").withColumn(
            "cents", F.expr("cents + zeroifnull(added)")
        )
        order_totals = order_totals.drop("added")
    amount_cols = {
        "total_amount": cents_to_money(F.col("cents")),
        "correction": cents_to_money(F.col("cents") - cents("total_amount")),
    }
    return order_totals.withColumns(amount_cols).select(*ORDERS.columns, "correction")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's last committed change, regardless of arrival order. Supports streaming DataFrames."""
    return get_latest_per_key(changes.drop("received_at"), ["order_id"], CHANGE_ORDER)


def classify_changes(latest_changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each change's ``outcome``: 'deleted', 'refused' if the order would violate a constraint, or 'applied'."""
    known_customers = customers.selectExpr("customer_id", "true known")
    # Unlike a batch row, a change record already has a typed date and never uses defaults.
    violation_conditions = [
        violation.applies
        for violation in build_row_violations(ORDERS)
        if (violation.rule, violation.column) != ("domain", "order_date")
    ]
    outcome = F.when(F.col("op") == "delete", "deleted").when(
        reduce(or_, violation_conditions, F.isnull("known")), "refused"
    )
    joined_df = lookup_join(
        latest_changes, known_customers, "customer_id", "left", spread_by="order_id"
    )
    joined_df = joined_df.withColumn("omitted", F.lit(None).cast("array<string>"))
    return joined_df.select(
        *latest_changes.columns, outcome.otherwise("applied").alias("outcome")
    )


def apply_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply ``latest_changes`` to ``orders``: a delete removes the order, and any other operation upserts it."""
    unchanged_orders = orders.join(
        latest_changes.select("order_id"), "order_id", "left_anti"
    )
    return unchanged_orders.unionByName(
        latest_changes.filter("op <> 'delete'").select(ORDERS.columns)
    )


def merge_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a full change log into ``orders``. The merge is idempotent."""
    return apply_changes(orders, get_latest_changes(changes))


def compute_measure_updates(
    measures: DataFrame, orders: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return new measures for customers whose measures differ after applying ``latest_changes`` to ``orders``.

    Only the previous and current customers of changed orders are recomputed. This uses their full
    order history, because cancelling the latest order cannot be handled by subtracting a delta.
    Customers with no remaining valid orders get a null date, frequency 0 and monetary 0.
    """
    previous_customers = orders.join(
        latest_changes.select("order_id"), "order_id", "left_semi"
    ).select("customer_id")
    affected_customers = materialise(
        previous_customers.union(latest_changes.select("customer_id")).distinct(),
        "touched",
    )
    customer_orders = lookup_join(
        apply_changes(orders, latest_changes),
        affected_customers,
        "customer_id",
        "left_semi",
        spread_by="order_id",
    )
    old_measures = measures.join(affected_customers, "customer_id", "left_semi").alias(
        "old"
    )
    new_measures = customer_measures(customer_orders).alias("new")
    return (
        new_measures.join(old_measures, "customer_id", "full")
        .filter(
            " OR ".join(
                f"new.{name} IS DISTINCT FROM old.{name}"
                for name in measures.columns[1:]
            )
        )
        .selectExpr(
            "customer_id",
            "new.last_order_date",
            "zeroifnull(new.frequency) frequency",
            "zeroifnull(new.monetary) monetary",
            "zeroifnull(new.frequency) - zeroifnull(old.frequency) frequency_change",
            "cast(zeroifnull(new.monetary) - zeroifnull(old.monetary) AS decimal(18,2)) monetary_change",
        )
    )


def apply_measure_updates(measures: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the output of :func:`compute_measure_updates` into ``measures``, dropping customers with no valid orders."""
    upserts = updates.filter("frequency > 0").select(measures.columns)
    return measures.join(
        updates.select("customer_id"), "customer_id", "left_anti"
    ).unionByName(upserts)


def check_restricted_deletes(
    delete_requests: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """For each delete request, count the referencing child rows and allow the delete only if there are none."""
    child_counts = child_df.groupBy(key).count()
    return delete_requests.join(child_counts, key, "left").selectExpr(
        f"{key} row_key", "zeroifnull(count) children", "count IS NULL deleted"
    )


def audit(stored: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the checked rows and violations for each integrity rule on the stored tables.

    Child rows are aggregated by foreign key before joining to their parents, so hot keys do not skew the join.
    """

    def count_violations(df: DataFrame, **rules: tuple[str, str]) -> DataFrame:
        """Evaluate rules given as SQL expression pairs: (source rows per row of ``df``, violation condition)."""
        rule_structs = ", ".join(
            f"struct('{rule}' AS rule, zeroifnull(sum({weight})) AS checked_rows, "
            f"zeroifnull(sum(if({condition}, {weight}, 0))) AS violations)"
            for rule, (weight, condition) in rules.items()
        )
        return df.selectExpr(f"array({rule_structs}) tallies").selectExpr(
            "inline(tallies)"
        )

    def count_by_normalized_value(table: Table, column: str) -> DataFrame:
        return stored[table].groupBy(folded(column).alias("key")).count()

    def count_by_foreign_key(child: Table, parent: Table) -> DataFrame:
        parent_keys = stored[parent].selectExpr(parent.key, "true has_parent")
        return (
            stored[child]
            .groupBy(parent.key)
            .count()
            .join(parent_keys, parent.key, "left")
        )

    unique_rule = ("count", "count > 1")
    foreign_key_rule = ("count", "has_parent IS NULL")
    orders = stored[ORDERS].selectExpr("order_id", "total_amount", "1 orders")
    return union_all(
        [
            count_violations(
                count_by_normalized_value(CUSTOMERS, "email"),
                customer_email=unique_rule,
            ),
            count_violations(
                count_by_normalized_value(CATEGORIES, "category_name"),
                category_name=unique_rule,
            ),
            count_violations(
                count_by_foreign_key(PRODUCTS, CATEGORIES),
                product_category=foreign_key_rule,
            ),
            count_violations(
                count_by_foreign_key(ORDERS, CUSTOMERS), order_customer=foreign_key_rule
            ),
            count_violations(
                count_by_foreign_key(ORDER_LINES, PRODUCTS),
                line_product=foreign_key_rule,
            ),
            count_violations(
                orders.join(
                    _compute_line_totals(stored[ORDER_LINES]), "order_id", "full"
                ),
                line_order=("lines", "orders IS NULL"),
                order_without_lines=("orders", "lines IS NULL"),
                order_total=("orders", "total_amount <> zeroifnull(line_total)"),
            ),
        ]
    )
