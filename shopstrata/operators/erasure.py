"""Find inactive customers and erase their personally identifiable information (PII)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The top-level domain is reserved, so mail is never delivered. Prefixing the customer id keeps emails unique.
ERASED_DOMAIN = "@erased.invalid"


def find_inactive_customers(
    customers: DataFrame, orders: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the ids of customers who signed up before ``cutoff_date`` and have no order of any status on or after it.

    Recent orders are deduplicated by customer first, so a high-volume customer does not become a hot join key.
    """
    active_ids = (
        orders.filter(F.col("order_date") >= cutoff_date)
        .select("customer_id")
        .distinct()
    )
    candidate_ids = customers.filter(F.col("signup_date") < cutoff_date).select(
        "customer_id"
    )
    return candidate_ids.join(active_ids, "customer_id", "left_anti")


def with_erased_flag(customers: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true for customers in ``erased_ids``, which must not contain duplicates."""
    erased_flags = erased_ids.select("customer_id", F.lit(True).alias("erased"))
    return customers.join(erased_flags, "customer_id", "left").fillna({"erased": False})


def anonymise_customers(customers: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Mask the names and contact details of customers in ``erased_ids``, keeping their id, city and sign-up date."""
    replacements = {
        "last_name": F.lit(""),
        "first_name": F.lit(""),
        "email": F.concat("customer_id", F.lit(ERASED_DOMAIN)),
        "phone": F.lit(None),
        "postal_code": F.lit(None),
    }
    masked_cols = {
        name: F.when(F.col("erased"), replacement).otherwise(F.col(name))
        for name, replacement in replacements.items()
    }
    return (
        with_erased_flag(customers, erased_ids)
        .withColumns(masked_cols)
        .select(customers.columns)
    )
