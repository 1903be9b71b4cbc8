"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements say what each result is in the most direct way, with global windows and plain joins,
over views named after the files of an export.
"""

VALID_ORDERS_TABLE = "(SELECT * FROM shop_orders WHERE status <> 'cancelled')"

LATEST_CHANGES = """(
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGED_ORDERS = f"""(
    SELECT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes)
    UNION ALL
    SELECT order_id, customer_id, order_date, total_amount, status FROM {LATEST_CHANGES} WHERE op <> 'delete'
)"""

LINE_AMOUNT = "quantity * unit_price::DECIMAL(28, 2)"

SEGMENT = """CASE
    WHEN rfm_score >= 13 THEN 'Champions' WHEN rfm_score >= 10 THEN 'Loyaux'
    WHEN rfm_score >= 7 THEN 'Potentiels' WHEN rfm_score >= 5 THEN 'A risque' ELSE 'Inactifs'
END"""

SCORE_COLUMNS = (
    "recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment"
)


def normalize_text(text: str) -> str:
    return f"strip_accents(lower(rtrim({text}, ' ')))"


def recompute_order_totals(
    orders: str = "shop_orders", lines: str = "shop_order_lines"
) -> str:
    return f"""(
        SELECT o.* REPLACE (coalesce(l.amount, 0) AS total_amount),
               o.total_amount AS charged, coalesce(l.lines, 0) AS line_count
        FROM {orders} o
        LEFT JOIN (SELECT order_id, sum({LINE_AMOUNT}) AS amount, count(*) AS lines FROM {lines} GROUP BY 1) l
            USING (order_id)
    )"""


def measures(day: str, orders: str = "shop_orders") -> str:
    return f"""(
        SELECT customer_id, max(order_date) AS last_order_date, DATE '{day}' - max(order_date) AS recency,
               count(*) AS frequency, sum(total_amount) AS monetary, DATE '{day}' AS snapshot_date
        FROM {orders} WHERE status <> 'cancelled' GROUP BY customer_id
    )"""


def with_segment(scores: str) -> str:
    return f"(SELECT *, r_score + f_score + m_score AS rfm_score, {SEGMENT} AS segment FROM {scores})"


def interpolated_bucket(order: str, group: str = "NULL") -> str:
    rank = f"row_number() OVER (PARTITION BY {group} ORDER BY {order})"
    size = f"count(*) OVER (PARTITION BY {group})"
    return f"greatest(1, (5 * ({rank} - 1) + {size} - 2) // greatest({size} - 1, 1))"


def interpolated_scores(buyers: str, group: str) -> str:
    r, f, m = (
        interpolated_bucket(f"{name}, customer_id", group)
        for name in ("recency", "frequency", "monetary")
    )
    return with_segment(f"""(
            SELECT *, if(count(*) OVER (PARTITION BY {group}) = 1, 1, 6 - {r}) AS r_score,
                   {f} AS f_score, {m} AS m_score
            FROM {buyers}
        )""")


def snapshot(day: str, orders: str = "shop_orders") -> str:
    scores = interpolated_scores(measures(day, orders), "snapshot_date")
    return f"(SELECT customer_id, {SCORE_COLUMNS}, snapshot_date FROM {scores})"


def history(*days: object) -> str:
    each = (
        snapshot(
            str(day), f"(SELECT * FROM shop_orders WHERE order_date <= DATE '{day}')"
        )
        for day in days
    )
    return f"({' UNION ALL '.join(each)})"


YEAR_END_SCORES = snapshot("2025-12-31")
DASHBOARD_HISTORY = history("2025-11-30", "2025-12-31")
