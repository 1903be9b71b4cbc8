"""DuckDB reference queries for :mod:`shopstrata.plans.application`."""

from shopstrata.plans import shared_sql as sql
from shopstrata.plans.dashboard_sql import chart_totals
from shopstrata.plans.enrichment_sql import PRODUCT_ENRICHMENT
from shopstrata.plans.loads_sql import WITH_BUILT_TABLES
from shopstrata.plans.reports_sql import SALES_REPORTS_PUBLISH

_SCORES = sql.snapshot("2026-01-31")

_STAGE_TOTALS = f"""
SELECT 'reports' AS stage, report AS item, row_count, amount FROM ({SALES_REPORTS_PUBLISH})
UNION ALL
SELECT 'enrichment', item, count(product_id), coalesce(sum(match_count), 0)::DECIMAL(18, 2)
FROM (SELECT unnest(['graded', 'ungraded']) AS item)
LEFT JOIN ({PRODUCT_ENRICHMENT}) ON item = if(nutri_grade IS NULL, 'ungraded', 'graded') GROUP BY item
UNION ALL
SELECT 'scores', segment, count(*), sum(monetary) FROM {_SCORES} GROUP BY segment
UNION ALL
SELECT 'dashboard', * FROM ({chart_totals(_SCORES)})
"""

SHOP_END_TO_END_RUN = WITH_BUILT_TABLES + _STAGE_TOTALS.replace("shop_", "built_")
