"""DuckDB reference queries for :mod:`shopstrata.plans.loads`.

The constraints are deliberately duplicated rather than read from the table declarations, so that an
incorrect declaration causes a result mismatch.
"""

from shopstrata.plans import shared_sql as sql


def _is_invalid_date(column: str) -> str:
    date_pattern = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
    is_valid = f"regexp_full_match({column}, '{date_pattern}') AND try_cast({column} AS DATE) IS NOT NULL"
    return f"{column} IS NOT NULL AND NOT ({is_valid})"


def _null_conditions(*columns: str) -> dict[str, str]:
    return {column: f"{column} IS NULL" for column in columns}


def _too_long_conditions(**limits: int) -> dict[str, str]:
    return {column: f"length({column}) > {limit}" for column, limit in limits.items()}


def _fill_default(column: str, value: str) -> str:
    return f"coalesce({column}, if(list_contains(omitted, '{column}'), {value}, NULL)) AS {column}"


_PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_lines": "line_id",
}

_FOREIGN_KEYS = {
    "customers": {},
    "products": {"category_id": "categories"},
    "orders": {"customer_id": "customers"},
    "order_lines": {"order_id": "orders", "product_id": "products"},
}

_UNIQUE_KEYS = {table: {key: key} for table, key in _PRIMARY_KEYS.items()}
_UNIQUE_KEYS["customers"]["email"] = sql.normalize_text("email")

_BATCHES_WITH_DEFAULTS = {
    "customers": "new_customers",
    "products": f"(SELECT * REPLACE ({_fill_default('stock', '0')}) FROM new_products)",
    "orders": f"""(SELECT * REPLACE ({_fill_default("total_amount", "0")}, {_fill_default("status", "'pending'")})
                   FROM new_orders)""",
    "order_lines": "new_order_lines",
}

_VIOLATION_CONDITIONS = {
    "customers": {
        "not_null": _null_conditions(
            "last_name", "first_name", "email", "city", "signup_date"
        ),
        "width": _too_long_conditions(
            last_name=50, first_name=50, city=50, email=100, phone=20, postal_code=10
        ),
        "domain": {"signup_date": _is_invalid_date("signup_date")},
    },
    "products": {
        "not_null": _null_conditions("product_name", "category_id", "price", "stock"),
        "width": {
            **_too_long_conditions(product_name=100, brand=50),
            "price": "abs(price) > 99999999.99",
        },
        "range": {"price": "price < 0", "stock": "stock < 0"},
    },
    "orders": {
        "not_null": _null_conditions(
            "customer_id", "order_date", "total_amount", "status"
        ),
        "width": {"total_amount": "abs(total_amount) > 99999999.99"},
        "domain": {
            "status": "status NOT IN ('pending', 'shipped', 'delivered', 'cancelled')",
            "order_date": _is_invalid_date("order_date"),
        },
        "range": {"total_amount": "total_amount < 0"},
    },
    "order_lines": {
        "not_null": _null_conditions(
            "order_id", "product_id", "quantity", "unit_price"
        ),
        "width": {"unit_price": "abs(unit_price) > 99999999.99"},
        "range": {"quantity": "quantity < 1", "unit_price": "unit_price < 0"},
    },
}


def screened(table: str, **parents: str) -> str:
    """Build SQL for the batch with a ``fault`` column: each row's first violated rule, excluding uniqueness."""
    cases = [
        f"WHEN {condition} THEN '{rule}'"
        for rule, conditions in _VIOLATION_CONDITIONS[table].items()
        for condition in conditions.values()
    ]
    cases += [
        f"WHEN {column} NOT IN (SELECT {column} FROM {parents.get(parent, 'shop_' + parent)}) THEN 'foreign_key'"
        for column, parent in _FOREIGN_KEYS[table].items()
    ]
    return f"(SELECT *, CASE {' '.join(cases)} END AS fault FROM {_BATCHES_WITH_DEFAULTS[table]})"


def _validated_batch(table: str, **parents: str) -> str:
    """Build SQL that adds a rejection ``reason`` to the batch and assigns missing ids to accepted rows."""
    primary_key = _PRIMARY_KEYS[table]
    is_duplicate = " OR ".join(
        f"""{key_expr} IS NOT NULL AND ({key_expr} IN (SELECT {key_expr} FROM shop_{table})
            OR row_no > min(row_no) FILTER (fault IS NULL) OVER (PARTITION BY {key_expr}))"""
        for key_expr in _UNIQUE_KEYS[table].values()
    )
    return f"""(
        WITH verdict AS (SELECT *, coalesce(fault, if({is_duplicate}, 'unique', NULL)) AS reason
                        FROM {screened(table, **parents)}),
        ids AS (SELECT {primary_key} FROM shop_{table} UNION ALL SELECT {primary_key} FROM verdict WHERE reason IS NULL)
        SELECT * REPLACE (
            coalesce({primary_key}, (SELECT coalesce(max({primary_key}), 0) FROM ids)
                + count(*) FILTER (reason IS NULL AND {primary_key} IS NULL) OVER (ORDER BY row_no)) AS {primary_key}
        )
        FROM verdict
    )"""


def outcome(validated_batch: str, *columns: str) -> str:
    typed_exprs = (
        f"try_cast({column} AS DATE)" if column.endswith("_date") else column
        for column in columns
    )
    select_list = ", ".join(
        f"if(reason IS NULL, {expr}, NULL) AS {column}"
        for expr, column in zip(typed_exprs, columns)
    )
    return f"SELECT row_no, reason, {select_list} FROM {validated_batch}"


def _loaded_table(table: str, columns: str, **parents: str) -> str:
    accepted = f"SELECT {columns} FROM {_validated_batch(table, **parents)} WHERE reason IS NULL"
    return f"(SELECT {columns} FROM shop_{table} UNION ALL {accepted})"


CUSTOMER_LOAD = outcome(
    _validated_batch("customers"), "customer_id", "email", "signup_date"
)

PRODUCT_LOAD = outcome(_validated_batch("products"), "product_id", "price", "stock")

ORDER_LOAD = outcome(
    _validated_batch("orders"),
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "status",
)

_VALIDATED_LINES = _validated_batch(
    "order_lines", orders=_loaded_table("orders", "order_id")
)

ORDER_LINE_LOAD = outcome(
    _VALIDATED_LINES, "line_id", "order_id", "product_id", "quantity", "unit_price"
)


def _table_totals(table: str, amount_expr: str) -> str:
    input_count = (
        f"(SELECT count(*) FROM shop_{table}) + (SELECT count(*) FROM new_{table})"
    )
    return f"SELECT '{table}', count(*), {input_count} - count(*), max({_PRIMARY_KEYS[table]}), {amount_expr} FROM built_{table}"


_CUSTOMER_COLUMNS = "customer_id, last_name, first_name, email, city"
_ORDER_COLUMNS = "order_id, customer_id, try_cast(order_date AS DATE) AS order_date, total_amount, status"
_LINE_COLUMNS = "line_id, order_id, product_id, quantity, unit_price"

LOADED_CUSTOMERS = _loaded_table("customers", _CUSTOMER_COLUMNS)

WITH_BUILT_TABLES = f"""
WITH built_categories AS (SELECT * FROM shop_categories),
built_customers AS {LOADED_CUSTOMERS},
built_products AS {_loaded_table("products", "product_id, product_name, category_id, price, brand")},
loaded_orders AS {_loaded_table("orders", _ORDER_COLUMNS, customers="built_customers")},
built_order_lines AS {_loaded_table("order_lines", _LINE_COLUMNS, orders="loaded_orders", products="built_products")},
built_orders AS {sql.recompute_order_totals("loaded_orders", "built_order_lines")}
"""

SHOP_DATABASE_BUILD = f"""
{WITH_BUILT_TABLES}
SELECT 'categories' AS table_name, count(*) AS stored_rows, 0 AS rejected_rows, max(category_id) AS max_id,
       NULL::DECIMAL(18, 2) AS amount
FROM shop_categories
UNION ALL {_table_totals("customers", "NULL")}
UNION ALL {_table_totals("products", "sum(price)")}
UNION ALL {_table_totals("orders", "sum(total_amount)")}
UNION ALL {_table_totals("order_lines", f"sum({sql.LINE_AMOUNT})")}
"""

COLUMN_DEFAULTS = f"""
SELECT 'new_products' AS table_name, row_no, f.stock, NULL AS total_amount, NULL AS status,
       (f.stock IS DISTINCT FROM sent.stock)::INT AS defaults_used
FROM {_BATCHES_WITH_DEFAULTS["products"]} f JOIN new_products sent USING (row_no)
UNION ALL
SELECT 'new_orders', row_no, NULL, f.total_amount, f.status,
       (f.total_amount IS DISTINCT FROM sent.total_amount)::INT + (f.status IS DISTINCT FROM sent.status)::INT
FROM {_BATCHES_WITH_DEFAULTS["orders"]} f JOIN new_orders sent USING (row_no)
"""

SURROGATE_KEYS = """
WITH ids AS (SELECT line_id FROM shop_order_lines UNION ALL SELECT line_id FROM new_order_lines)
SELECT row_no,
       coalesce(sent.line_id, (SELECT coalesce(max(line_id), 0) FROM ids)
           + count(*) FILTER (sent.line_id IS NULL) OVER (ORDER BY row_no)) AS line_id,
       sent.line_id IS NULL AS assigned
FROM new_order_lines sent
"""


def _select_violations(table: str, rule: str, column: str, condition: str) -> str:
    return f"""
        SELECT 'new_{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, row_no AS row_key
        FROM {_BATCHES_WITH_DEFAULTS[table]} WHERE {condition}
    """


def _row_check(rule: str) -> str:
    return " UNION ALL ".join(
        _select_violations(table, rule, column, condition)
        for table, rules in _VIOLATION_CONDITIONS.items()
        for column, condition in rules.get(rule, {}).items()
    )


def _violates_foreign_key(column: str, parent: str) -> str:
    sources = (
        [f"shop_{parent}", f"new_{parent}"]
        if parent in _PRIMARY_KEYS
        else [f"shop_{parent}"]
    )
    unmatched_conditions = (
        f"{column} NOT IN (SELECT {column} FROM {source} WHERE {column} IS NOT NULL)"
        for source in sources
    )
    return " AND ".join([f"{column} IS NOT NULL", *unmatched_conditions])


def _violates_unique(table: str, key_expr: str) -> str:
    duplicate_keys = (
        f"SELECT {key_expr} FROM new_{table} GROUP BY 1 HAVING count(*) > 1"
    )
    return f"{key_expr} IN (SELECT {key_expr} FROM shop_{table}) OR {key_expr} IN ({duplicate_keys})"


CHECK_NOT_NULL = _row_check("not_null")

CHECK_WIDTH = _row_check("width")

CHECK_DOMAIN = _row_check("domain")

CHECK_RANGES = _row_check("range")

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    _select_violations(
        table, "foreign_key", column, _violates_foreign_key(column, parent)
    )
    for table, parents in _FOREIGN_KEYS.items()
    for column, parent in parents.items()
)

CHECK_UNIQUE = " UNION ALL ".join(
    _select_violations(table, "unique", column, _violates_unique(table, key_expr))
    for table, key_exprs in _UNIQUE_KEYS.items()
    for column, key_expr in key_exprs.items()
)

STRICT_LOAD_GATE = f"""
WITH found AS (
    {" UNION ALL ".join([CHECK_NOT_NULL, CHECK_WIDTH, CHECK_DOMAIN, CHECK_RANGES, CHECK_FOREIGN_KEYS, CHECK_UNIQUE])}
)
SELECT table_name, rule, count(row_key) AS violations, count(DISTINCT row_key) AS bad_rows, min(row_key) AS first_row,
       (SELECT count(*) FROM found) = 0 AS load_allowed
FROM (
    SELECT table_name, unnest(['not_null', 'unique', 'foreign_key', 'range', 'domain', 'width']) AS rule
    FROM (SELECT unnest(['new_customers', 'new_products', 'new_orders', 'new_order_lines']) AS table_name)
)
LEFT JOIN found USING (table_name, rule)
GROUP BY table_name, rule
"""
