"""DuckDB reference queries for :mod:`shopstrata.plans.enrichment`."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"

PRODUCT_TERMS = f"""(
    SELECT *, regexp_replace(concat_ws(' ', brand, product_name), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS search_term
    FROM shop_products
)"""

PRODUCT_SEARCH_TERMS = f"""
SELECT product_id, search_term, count(*) OVER (PARTITION BY search_term) AS products_sharing FROM {PRODUCT_TERMS}
"""


def _extract_grade(field: str) -> str:
    return f"if(json_type(answer, '$.products[0].{field}') = 'VARCHAR', answer ->> '$.products[0].{field}', NULL)"


_FLATTENED_RESPONSES = f"""(
    SELECT * EXCLUDE (answer), answer IS NULL AS failed,
           {_extract_grade("nutriscore_grade")} AS nutri_grade, {_extract_grade("ecoscore_grade")} AS eco_grade,
           CASE WHEN json_type(answer, '$.count') IS NULL THEN 0
                WHEN json_type(answer, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(answer ->> 'count' AS BIGINT)
           END AS match_count
    FROM (
        SELECT DISTINCT * EXCLUDE (body),
               CASE WHEN http_status NOT BETWEEN 400 AND 599 AND json_valid(body)
                    THEN if(json_type(body) = 'OBJECT', body, NULL) END AS answer
        FROM lookup_responses
    )
)"""

LATEST_RESPONSES = f"""(
    SELECT *, count(*) OVER (PARTITION BY search_term) AS attempts FROM {_FLATTENED_RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

LOOKUP_RESPONSE_FLATTEN = f"""
SELECT response_id, search_term, failed, nutri_grade, eco_grade, match_count FROM {_FLATTENED_RESPONSES}
"""

PRODUCT_ENRICHMENT = f"""
SELECT product_id, product_name, brand, price, category_name, nutri_grade, eco_grade,
       if(response_id IS NULL, 0, match_count) AS match_count
FROM {PRODUCT_TERMS} JOIN shop_categories USING (category_id) LEFT JOIN {LATEST_RESPONSES} USING (search_term)
"""

LOOKUP_BACKLOG = f"""
SELECT search_term, if(failed, 'failed', 'missing') AS reason, count(*) AS products,
       coalesce(attempts, 0) AS attempts, http_status AS last_status
FROM {PRODUCT_TERMS} LEFT JOIN {LATEST_RESPONSES} USING (search_term)
WHERE failed IS NOT false
GROUP BY ALL
"""


def _token_rows(key: str, text_column: str, relation: str) -> str:
    tokens = rf"regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{Nd}}]+')"
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {key}) AS size
        FROM (SELECT DISTINCT {key}, unnest({tokens}) AS token FROM {relation})
    )"""


_TOKEN_OVERLAPS = f"""(
    SELECT search_term, entry_id, t.size AS term_size, e.size AS entry_size, count(*) AS shared
    FROM {_token_rows("search_term", "search_term", PRODUCT_TERMS)} t
    JOIN {_token_rows("entry_id", "text", "external_catalog")} e USING (token)
    GROUP BY ALL
)"""

CATALOG_MATCH = f"""
SELECT search_term, entry_id, nutri_grade, eco_grade, count(entry_id) OVER (PARTITION BY search_term) AS match_count
FROM (SELECT DISTINCT search_term FROM {PRODUCT_TERMS})
LEFT JOIN (SELECT * FROM {_TOKEN_OVERLAPS} WHERE shared = term_size) USING (search_term)
LEFT JOIN (SELECT DISTINCT * FROM external_catalog) USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY popularity DESC NULLS LAST, entry_id) = 1
"""

CATALOG_FUZZY_MATCH = f"""
SELECT search_term, entry_id, shared / (term_size + entry_size - shared) AS similarity
FROM {_TOKEN_OVERLAPS} WHERE 10 * shared >= 7 * (term_size + entry_size - shared)
"""

CATALOG_ENRICHMENT = f"""
SELECT product_id, search_term,
       CASE WHEN NOT failed THEN 'lookup' WHEN entry_id IS NOT NULL THEN 'catalog' ELSE 'none' END AS source,
       if(NOT failed, a.nutri_grade, c.nutri_grade) AS nutri_grade,
       if(NOT failed, a.eco_grade, c.eco_grade) AS eco_grade,
       if(NOT failed, a.match_count, c.match_count) AS match_count
FROM {PRODUCT_TERMS} LEFT JOIN {LATEST_RESPONSES} a USING (search_term) JOIN ({CATALOG_MATCH}) c USING (search_term)
"""
