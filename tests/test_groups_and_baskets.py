"""Tests for account grouping and frequent itemsets. All accounts are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

from shopstrata.operators.accounts import summarize_account_groups, connected_components
from shopstrata.operators.baskets import find_frequent_itemsets
from shopstrata.tables import CUSTOMERS, ORDER_LINES, ORDERS
from tests.support import make_df, collect_sorted_rows

DAY = date(2030, 1, 1)


def test_paths_stars_and_cycles_each_form_one_connected_component(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1600), 600)
    subgraphs = [
        list(pairwise(range(300))),
        list(pairwise(shuffled_nodes)),
        [(5000, leaf) for leaf in range(5001, 5400)],
        [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1)],
    ]
    edges = make_df(
        spark, "a long, b long", [edge for subgraph in subgraphs for edge in subgraph]
    )

    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    )


def test_accounts_are_linked_transitively_by_email_and_phone(spark):
    contacts = {
        4: ("al@x.test", "000"),
        2: ("AL+shop@x.test", "01 02"),
        9: ("bo@x.test", "0102"),
        3: (" bo+2@x.test", None),
        5: ("", "000"),
        6: (" ", "n/a"),
    }
    customers = [
        (customer_id, "Roy", "Ana", email, phone, "East", None, DAY)
        for customer_id, (email, phone) in contacts.items()
    ]
    orders = [
        (1, 4, DAY, 5, "shipped"),
        (2, 3, DAY, 7, "pending"),
        (3, 5, DAY, 9, "cancelled"),
    ]

    groups = summarize_account_groups(
        make_df(spark, CUSTOMERS, customers), make_df(spark, ORDERS, orders)
    )
    linked_rows = [(customer_id, 2, 4, 2, 12) for customer_id in (2, 3, 4, 9)]
    assert collect_sorted_rows(groups) == sorted(
        [*linked_rows, (5, 5, 1, 0, 0), (6, 6, 1, 0, 0)]
    )


def test_frequent_itemsets_equal_brute_force_counts(spark):
    rng = random.Random(1)
    baskets = [rng.choices(range(6, 14), k=rng.randint(1, 9)) for _ in range(199)] + [
        list(range(3000))
    ]
    orders = [
        (order_id, 1, DAY, Decimal(0), "shipped") for order_id in range(len(baskets))
    ]
    order_products = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    lines = [
        (line_id, order_id, product_id, 1, Decimal(1))
        for line_id, (order_id, product_id) in enumerate(order_products)
    ]

    filtered_baskets = [
        sorted(set(basket).intersection(range(6, 14))) for basket in baskets
    ]
    counts = Counter(
        subset
        for basket in filtered_baskets
        for size in range(2, 9)
        for subset in combinations(basket, size)
    )
    expected = sorted(
        (",".join(map(str, s)), len(s), count, count / 200)
        for s, count in counts.items()
        if count >= 14
    )

    itemsets = find_frequent_itemsets(
        make_df(spark, ORDERS, orders),
        make_df(spark, ORDER_LINES, lines),
        Fraction(7, 100),
    )
    assert collect_sorted_rows(itemsets) == expected
    assert min(count for _, _, count, _ in expected) == 14
