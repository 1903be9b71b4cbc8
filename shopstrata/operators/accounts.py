"""Identity resolution: link accounts that belong to one person through a shared email address or phone number."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, total
from shopstrata.functions.text import mailbox, phone_number
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.rfm import customer_measures
from shopstrata.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled as the node
    with the smallest hash among itself and its neighbours, and the resulting self-loops are dropped. Each
    iteration shrinks the graph by a constant factor, so even long chains need few iterations, and the
    edge count never grows. The label mappings are then composed in reverse order.
    """
    label_mappings = []
    links = materialise(
        edges.selectExpr("inline(array((a, b), (b AS a, a AS b)))")
        .filter("a <> b")
        .distinct(),
        "links",
    )
    for seed in count():
        min_hash_node = f"least(min((xxhash64(b, {seed}) AS h, b AS id)), (xxhash64(a, {seed}) AS h, a AS id)).id"
        labels = materialise(
            links.groupBy("a").agg(F.expr(min_hash_node)).toDF("node", "component"),
            "names",
        )
        label_mappings.append(labels)
        relabelled = lookup_join(links, labels.toDF("a", "new_a"), "a", spread_by="b")
        relabelled = lookup_join(
            relabelled, labels.toDF("b", "new_b"), "b", spread_by="a", profile=links
        )
        links = materialise(
            relabelled.selectExpr("new_a a", "new_b b").filter("a <> b").distinct(),
            "links",
        )
        if links.isEmpty():
            break

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        joined = lookup_join(
            labels,
            components.toDF("component", "final"),
            "component",
            "left",
            spread_by="node",
        )
        components = materialise(
            joined.selectExpr("node", "coalesce(final, component) component"), "names"
        )
    return components


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return each ``customer_id`` with its ``group_id`` (the group's smallest id) and group size, ``accounts``.

    Each shared email or phone number is represented by its smallest customer id, so a widely shared
    contact produces one row per account rather than one per pair. Only accounts that share both their
    email and their phone number can connect two contacts, so the resulting graph is small.
    """
    contact_keys = F.array(
        F.concat(F.lit("mail:"), mailbox("email")),
        F.concat(F.lit("tel:"), phone_number("phone")),
    )
    contacts = customers.select(
        "customer_id", F.explode(contact_keys).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = materialise(
        lookup_join(contacts, shared_contacts, "contact", spread_by="customer_id")
        .groupBy("customer_id")
        .agg(F.min("first_holder").alias("a"), F.max("first_holder").alias("b")),
        "ties",
    )
    components = connected_components(edges.select("a", "b")).toDF("a", "component")
    with_components = lookup_join(
        edges, components, "a", "left", spread_by="customer_id"
    )
    members = materialise(
        with_components.selectExpr("customer_id", "coalesce(component, a) component"),
        "members",
    )

    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("accounts")
    )
    return customers.join(
        lookup_join(members, groups, "component", spread_by="customer_id"),
        "customer_id",
        "left",
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) group_id",
        "coalesce(accounts, 1) accounts",
    )


def summarize_account_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the output of :func:`link_accounts` with the count and total value of each group's valid orders."""
    measures = customer_measures(orders).drop("last_order_date")
    members = materialise(
        link_accounts(customers).join(measures, "customer_id", "left").fillna(0),
        "members",
    )

    unlinked = members.filter("accounts = 1")
    linked = members.filter("accounts > 1")
    totals = linked.groupBy("group_id").agg(
        F.sum("frequency").alias("frequency"),
        total(cents("monetary")).alias("monetary"),
    )
    with_totals = lookup_join(
        linked.drop("frequency", "monetary"),
        totals,
        "group_id",
        spread_by="customer_id",
    )
    return unlinked.unionByName(with_totals).withColumnsRenamed(
        {"frequency": "group_frequency", "monetary": "group_monetary"}
    )
