"""Generate a small shop dataset covering the edge cases that the table schemas allow.

All people, addresses and lookup responses are synthetic, and the bad data is intentional: orphaned foreign keys,
frequent ties, ids beyond 53 bits, negative amounts, near-duplicate spellings and malformed JSON.
"""

import json
import random
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from shopstrata import tables
from shopstrata.tables import Table

LARGE_ID = 2**53
CITIES = [
    "Évry",
    "EVRY",
    "evry  ",
    unicodedata.normalize("NFD", "Évry"),
    " Évry",
    "Ăn Khê",
    "an khe",
    "東京",
    "",
    "Lyon",
]
STATUSES = ["delivered"] * 5 + [
    "pending",
    "shipped",
    "cancelled",
    "cancelled",
    "Cancelled",
    "cancelled ",
]
AMOUNTS = [
    Decimal(text) for text in "0 0 10 10 10.01 25.50 50 50.01 99.99 1200 -5.25".split()
]
EDGE_CASE_AMOUNTS = [
    None,
    Decimal("-0.01"),
    Decimal("99999999.99"),
    Decimal("100000000"),
    Decimal("-100000000"),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2026-02-30",
    "2026-1-5",
    " 2026-01-05",
    "2026-01-05\n",
    "0999-12-31",
    "1000-01-01",
]
EDGE_CASE_DATES += [
    "1582-10-10",
    "1900-02-29",
    "2024-02-29",
    "２０２６-01-05",
    "2026-01-05T00:00",
    "9999-12-31",
]
OMITTED_COLUMNS = [
    [],
    [],
    None,
    ["stock"],
    ["status"],
    ["total_amount", "status"],
    ["Status", None],
    ["price", "stock"],
]
WORDS = "fig soap rosé rose balm 5ml 50ml oat mist silk duo jar tube mint aloe".split()
BRANDS = [None, "", "Acme", "ACME", " Acme", "\tLumé", "Lume"]
GRADES = [None, "a", "b", "c", "d", "e", "A", "unknown", ""]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "7",
        "<html>",
        '[{"count": 1}]',
        '{"count": 3, "products": [{"nutriscore_gr',
    ),
    *(
        '{"count": 3} trailing',
        '{"count": 3}{"count": 4}',
        '{"count": 3}, {"count": 4}',
        "{'count': 3}",
    ),
    *(
        '{"count": null}',
        '{"count": "7"}',
        '{"count": 7.5}',
        '{"count": true}',
        '{"Count": 7}',
        '{"count": -2}',
    ),
    *(
        '{"page": {"count": 9}}',
        '{"count": 2, "products": "none"}',
        '{"count": 2, "products": [null, {}]}',
    ),
    '{"count": 2, "products": {"nutriscore_grade": "a"}}',
    '{"count": 4000000000, "products": [{"nutriscore_grade": 5, "ecoscore_grade": "b"}, 1]}',
    '\n {"products": [{"other": {"ecoscore_grade": "e"}}, {"nutriscore_grade": "a"}]} \n',
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for all twelve tables of an export."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_edge_case(default, edge_cases):
        return pick(edge_cases) if rng.random() < 0.12 else default

    def random_date() -> date:
        return date(2024, 6, 30) + timedelta(
            days=pick([0, 184, 518, 549, 560, *rng.sample(range(550), 12)])
        )

    def random_timestamp() -> datetime:
        return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(
            minutes=30 * rng.randrange(12)
        )

    def random_email() -> str:
        return f"{pick(['zoe', 'Zoé', 'al', ' al'])}{rng.randrange(40)}{pick(['', '', '+x'])}@a.test{pick(['', ' '])}"

    def random_phone() -> str | None:
        number = rng.randrange(1, 40)
        return pick(
            [None, "", "n/a", "000", f"06-{number}", f"06 {number}", f"06{number}"]
        )

    def random_phrase() -> str:
        return " ".join(rng.sample(WORDS, pick([1, 2, 2, 3, 4, 6, 7, 9, 13])))

    def shuffle_with_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    customer_ids = [-3, 0, *range(1, 36), *range(LARGE_ID, LARGE_ID + 10)]
    product_ids = [*range(1, 50), LARGE_ID + 1]
    order_ids = [*range(1, 240), *range(LARGE_ID, LARGE_ID + 20)]
    order_customer_ids = [*customer_ids[:-3], 777, 778, *[5] * 20]

    categories = [
        (1, "Soins", None),
        (2, "SOINS ", "twin"),
        (3, "Bain", ""),
        (4, "Empty", None),
        (LARGE_ID, "Rare", None),
    ]
    customers = [
        (
            key,
            pick(["Roy", "", 'O\'Neil, "Jr"\n']),
            pick(["Ana", "🙂"]),
            random_email(),
            random_phone(),
            pick(CITIES),
            None,
            signup_date,
        )
        for key in customer_ids
        for signup_date in [pick([date(2022, 12, 31), date(2023, 1, 1)])]
    ]
    customers[0] = (*customers[0][:5], "Lonely", *customers[0][6:])
    products = [
        (
            key,
            maybe_edge_case(random_phrase(), ["", "--", "fig ", "Fig  Soap"]),
            maybe_edge_case(pick([1, 2, 3]), [99, LARGE_ID]),
            *rest,
        )
        for key in product_ids
        for rest in [(pick(AMOUNTS), pick([0, 3]), pick(BRANDS))]
    ]
    orders = [
        (key, pick(order_customer_ids), random_date(), pick(AMOUNTS), pick(STATUSES))
        for key in order_ids
    ]
    orders.append((999, 6, date(2025, 3, 1), Decimal("99999999.99") + 100, "delivered"))
    line_order_ids = [*order_ids[20:], 5555, *[30] * 60]
    order_lines = [
        (
            3 * key,
            pick(line_order_ids),
            pick([*product_ids[6:], 888, *[1, 2, 3] * 25]),
            pick([1, 1, 2, 7]),
            pick(AMOUNTS),
        )
        for key in range(1, 1000)
    ]

    def random_incoming_id(existing_id: int):
        return pick([None, None, None, existing_id, *rng.sample(range(4000, 4040), 2)])

    new_customers = [
        (
            random_incoming_id(1),
            maybe_edge_case("Roy", [None, "🙂" * 50, "é" * 51]),
            maybe_edge_case("Ana", [None, ""]),
            maybe_edge_case(random_email(), [None, "x" * 101]),
            maybe_edge_case(random_phone(), ["1" * 21]),
            maybe_edge_case("Lyon", [None, "Lyon" + " " * 47]),
            maybe_edge_case("01000", [None, "1" * 11]),
            maybe_edge_case("2026-01-05", EDGE_CASE_DATES),
        )
        for _ in range(120)
    ]
    new_products = [
        (
            random_incoming_id(1),
            maybe_edge_case(random_phrase(), [None, "x" * 101]),
            maybe_edge_case(1, [None, 99]),
            maybe_edge_case(Decimal(5), EDGE_CASE_AMOUNTS),
            pick([None, 0, 4, 4, 4, -1]),
            maybe_edge_case(None, ["x" * 51]),
            pick(OMITTED_COLUMNS),
        )
        for _ in range(80)
    ]
    new_orders = [
        (
            random_incoming_id(1),
            maybe_edge_case(
                pick(customer_ids), [None, 777, *range(4000, 4010), LARGE_ID + 10]
            ),
            pick(EDGE_CASE_DATES) if i < 40 else "2026-01-05",
            maybe_edge_case(pick([Decimal(5), Decimal(5), None]), EDGE_CASE_AMOUNTS),
            pick([None, *STATUSES]),
            pick(OMITTED_COLUMNS),
        )
        for i in range(160)
    ]
    new_order_lines = [
        (
            random_incoming_id(3),
            pick(
                [
                    None,
                    1,
                    2,
                    3,
                    rng.randrange(4000, 4040),
                    rng.randrange(LARGE_ID, LARGE_ID + 90),
                ]
            ),
            maybe_edge_case(1, [None, 888, *range(4000, 4010), LARGE_ID + 2]),
            maybe_edge_case(2, [None, 0, -1]),
            maybe_edge_case(Decimal(5), EDGE_CASE_AMOUNTS),
        )
        for _ in range(160)
    ]

    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=4),
    ]
    order_ids_to_delete = [order[0] for order in orders if order[1] in (1, 2)]
    changes = [
        (
            key,
            pick(["insert", "update", "delete", "DELETE"]),
            pick([*range(200, 260), LARGE_ID]),
            pick([*order_customer_ids, 9001]),
        )
        + (
            random_date(),
            pick(AMOUNTS),
            pick(STATUSES),
            committed_at,
            committed_at + pick(delays),
        )
        for key in range(1, 150)
        for committed_at in [random_timestamp()]
    ]
    month_end = datetime(2026, 1, 31, 23, 59, 59, 999999, tzinfo=UTC)
    changes += [
        (
            1000 + i,
            "delete",
            key,
            1,
            random_date(),
            Decimal(1),
            "pending",
            month_end,
            month_end,
        )
        for i, key in enumerate(order_ids_to_delete)
    ]

    def random_response_body() -> str:
        product = {"nutriscore_grade": pick(GRADES), "ecoscore_grade": pick(GRADES)}
        return json.dumps(
            {"count": rng.randrange(9), "products": [product]}, indent=pick([None, 1])
        )

    search_terms = [
        f"{brand or ''} {name}".strip() for _, name, _, _, _, brand in products
    ]
    responses = [
        (
            key,
            pick([*search_terms[:40], "nobody's"]),
            random_timestamp(),
            maybe_edge_case(200, [None, 302, 399, 400, 599, 600]),
            body,
        )
        for key, body in enumerate(
            [
                *EDGE_CASE_BODIES,
                *EDGE_CASE_BODIES,
                *(random_response_body() for _ in range(60)),
            ]
        )
    ]

    def perturb_term(term: str) -> str:
        words = term.split()
        sampled_words = rng.sample(
            words, max(len(words) - pick([0, 0, 1, 2]), 0)
        ) + rng.sample(WORDS, pick([0, 0, 1, 2, 4]))
        return pick([str.upper, str])(pick([" ", ", ", "-"]).join(sampled_words))

    catalog_entries = [
        (
            key,
            maybe_edge_case(perturb_term(pick(search_terms)), [None, "", "?!"]),
            pick([None, 0, 5, 5]),
            pick(GRADES),
            pick(GRADES),
        )
        for key in range(-5, 300)
    ]

    def make_batch_rows(rows: list) -> list:
        return [
            (7 * i + 1, *row) for i, row in enumerate(shuffle_with_duplicates(rows))
        ][::-1]

    return {
        tables.CATEGORIES: categories,
        tables.CUSTOMERS: customers,
        tables.PRODUCTS: products,
        tables.ORDERS: orders,
        tables.ORDER_LINES: order_lines,
        tables.CUSTOMERS.batch: make_batch_rows(new_customers),
        tables.PRODUCTS.batch: make_batch_rows(new_products),
        tables.ORDERS.batch: make_batch_rows(new_orders),
        tables.ORDER_LINES.batch: make_batch_rows(new_order_lines),
        tables.ORDER_CHANGES: shuffle_with_duplicates(changes),
        tables.LOOKUP_RESPONSES: shuffle_with_duplicates(responses),
        tables.EXTERNAL_CATALOG: shuffle_with_duplicates(catalog_entries),
    }
