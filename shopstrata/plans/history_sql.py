"""DuckDB reference queries for :mod:`shopstrata.plans.history`."""

from shopstrata.plans import shared_sql as sql
from shopstrata.plans.enrichment_sql import PRODUCT_ENRICHMENT
from shopstrata.plans.year_end import MONTH_ENDS

_JANUARY_AFTER_CHANGES = sql.snapshot("2026-01-31", sql.MERGED_ORDERS)

RFM_SCORING_RUN = (
    f"SELECT * FROM ({sql.snapshot('2025-12-30')} UNION ALL {sql.YEAR_END_SCORES})"
)

RFM_RUN_SUMMARY = f"""
WITH enriched AS ({PRODUCT_ENRICHMENT})
SELECT enrich, (SELECT count(*) FROM {sql.VALID_ORDERS_TABLE}) AS valid_orders,
       if(enrich, (SELECT count(*) FROM enriched), NULL) AS enriched_products,
       if(enrich, (SELECT count(nutri_grade) FROM enriched), NULL) AS graded_products,
       (SELECT count(DISTINCT customer_id) FROM {sql.VALID_ORDERS_TABLE}) AS scored_customers
FROM (SELECT unnest([true, false]) AS enrich)
"""

RFM_RUN_RESTART = f"""
SELECT phase, snapshot_date, segment, count(*) AS customers, sum(monetary) AS monetary
FROM (
    SELECT unnest(['stopped', 'restarted']) AS phase, * FROM {sql.snapshot("2025-11-30")}
    UNION ALL
    SELECT 'restarted', * FROM {sql.YEAR_END_SCORES}
)
GROUP BY 1, 2, 3
"""

JANUARY_SCORED_TWICE = f"""
WITH rescored AS {_JANUARY_AFTER_CHANGES}
SELECT * FROM rescored
UNION ALL
SELECT * FROM {sql.snapshot("2026-01-31")} WHERE customer_id NOT IN (SELECT customer_id FROM rescored)
"""

RFM_SNAPSHOT_UPSERT = f"SELECT * FROM {sql.YEAR_END_SCORES} UNION ALL SELECT * FROM ({JANUARY_SCORED_TWICE})"

RFM_HISTORY_BACKFILL = f"SELECT * FROM {sql.history(*MONTH_ENDS)}"

RFM_BACKTEST = f"""
WITH followed AS (
    SELECT snapshot_date, rfm_score, segment, sum(total_amount) AS spent
    FROM {sql.history(*MONTH_ENDS)} h
    LEFT JOIN {sql.VALID_ORDERS_TABLE} o
        ON o.customer_id = h.customer_id AND order_date - snapshot_date BETWEEN 1 AND 90
    WHERE DATE '2025-12-31' - snapshot_date >= 90
    GROUP BY 1, 2, 3, h.customer_id
), scores AS (
    SELECT snapshot_date, rfm_score, segment, count(*) AS buyers, count(spent) AS responders,
           coalesce(sum(spent), 0) AS later_revenue, responders / buyers AS response_rate
    FROM followed GROUP BY 1, 2, 3
)
SELECT *, response_rate * sum(buyers) OVER that_day / nullif(sum(responders) OVER that_day, 0) AS lift,
       sum(responders) OVER (that_day ORDER BY rfm_score DESC)
           / nullif(sum(responders) OVER that_day, 0) AS captured_share
FROM scores WINDOW that_day AS (PARTITION BY snapshot_date)
"""

SNAPSHOT_READ = f"""
SELECT unnest(if(snapshot_date = DATE '2025-12-31', ['all', 'one_date'], ['all'])) AS request, *
FROM {sql.DASHBOARD_HISTORY}
"""

CHECK_SCORE_BATCH = f"""
WITH scores AS {_JANUARY_AFTER_CHANGES}
SELECT 'rfm_snapshots' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, customer_id AS row_key
FROM scores WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION ALL
SELECT 'rfm_snapshots', 'width', 'monetary', customer_id FROM scores WHERE abs(monetary) > 99999999.99
"""

RFM_GUARDED_STORE = f"""
WITH offered AS (
    SELECT *, customer_id NOT IN (SELECT customer_id FROM shop_customers) AS stranger,
           abs(monetary) > 99999999.99 AS oversized
    FROM (
        SELECT 1 AS batch, * FROM {sql.snapshot("2026-01-31")}
        UNION ALL SELECT unnest([2, 3]), * FROM {_JANUARY_AFTER_CHANGES}
    )
    WHERE batch < 3 OR NOT (stranger OR oversized)
), judged AS (
    SELECT batch, count(customer_id) AS batch_rows, count(*) FILTER (stranger) AS unknown_customers,
           count(*) FILTER (oversized) AS oversized_amounts, unknown_customers + oversized_amounts = 0 AS stored
    FROM range(1, 4) batches(batch) LEFT JOIN offered USING (batch) GROUP BY batch
), histories AS (
    SELECT moment AS batch, arg_max(monetary, batch) AS monetary, arg_max(rfm_score, batch) AS rfm_score
    FROM range(1, 4) moments(moment) JOIN offered ON batch <= moment
    WHERE offered.batch IN (SELECT batch FROM judged WHERE stored) GROUP BY moment, customer_id
)
SELECT judged.*, count(monetary) AS history_rows, coalesce(sum(monetary), 0) AS history_monetary,
       coalesce(sum(rfm_score), 0) AS history_score
FROM judged LEFT JOIN histories USING (batch) GROUP BY ALL
"""
