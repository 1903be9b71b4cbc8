"""DuckDB reference queries for :mod:`shopstrata.plans.dashboard`."""

from shopstrata.plans.shared_sql import DASHBOARD_HISTORY

_BEST_FILTER = "segment IN ('Champions', 'Loyaux')"
_LAPSED_FILTER = "segment IN ('A risque', 'Inactifs') AND recency BETWEEN 90 AND 730"


def _filter_history(condition: str) -> str:
    return f"(SELECT * FROM {DASHBOARD_HISTORY} WHERE {condition})"


def _segment_counts(relation: str) -> str:
    return f"SELECT segment, count(*) AS customers FROM {relation} GROUP BY segment ORDER BY customers, segment"


def _histogram(relation: str) -> str:
    return f"""
        SELECT segment, bin, low + bin * span::DOUBLE / 30 AS bin_start, low + (bin + 1) * span::DOUBLE / 30 AS bin_end,
               count(*) AS customers
        FROM (
            SELECT segment, min(monetary) OVER () AS low, max(monetary) OVER () - low AS span,
                   least(29, ((monetary - low) * 3000)::HUGEINT // greatest((span * 100)::HUGEINT, 1)) AS bin
            FROM {relation}
        )
        GROUP BY segment, bin, low, span
    """


def _heatmap(relation: str) -> str:
    pivot_columns = ", ".join(
        f"avg(m_score) FILTER (f_score = {score}) AS f{score}" for score in range(1, 6)
    )
    return f"""
        WITH kept AS {relation}
        SELECT r_score, {pivot_columns} FROM range(1, 6) grid(r_score) LEFT JOIN kept USING (r_score)
        WHERE EXISTS (SELECT * FROM kept)
        GROUP BY r_score
    """


FILTER_DOMAINS = f"""
SELECT 'stored' AS history, coalesce(string_agg(DISTINCT segment, ',' ORDER BY segment), '') AS segments,
       coalesce(min(recency), 0) AS recency_min, coalesce(max(recency), 365) AS recency_max, count(*) AS row_count
FROM {DASHBOARD_HISTORY}
UNION ALL
SELECT 'empty', '', 0, 365, 0
"""

SEGMENT_FILTER = f"""
WITH history AS {DASHBOARD_HISTORY}
SELECT 'best' AS selection, * FROM history WHERE {_BEST_FILTER}
UNION ALL SELECT 'recent', * FROM history WHERE recency BETWEEN 0 AND 30
UNION ALL SELECT 'lapsed', * FROM history WHERE {_LAPSED_FILTER}
UNION ALL SELECT 'one_bound', * FROM history WHERE segment = 'Potentiels'
"""

RFM_POINTS = f"""
SELECT customer_id, recency, monetary, frequency, rfm_score, segment FROM {_filter_history("recency BETWEEN 0 AND 365")}
"""

SEGMENT_COUNTS = _segment_counts(_filter_history("recency BETWEEN 0 AND 730"))

MONETARY_HISTOGRAM = _histogram(_filter_history(_LAPSED_FILTER))

RF_HEATMAP = _heatmap(_filter_history(f"{_BEST_FILTER} AND recency BETWEEN 0 AND 365"))


def chart_totals(history: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{chart}' AS dataset, count(*) AS row_count, coalesce({total_expr}, 0)::DECIMAL(18, 2) AS total
            FROM ({query})"""
        for chart, query, total_expr in (
            ("rfm_points", f"SELECT * FROM {history}", "sum(monetary)"),
            ("segment_counts", _segment_counts(history), "sum(customers)"),
            ("monetary_histogram", _histogram(history), "sum(customers)"),
            (
                "rf_heatmap",
                _heatmap(history),
                "count(f1) + count(f2) + count(f3) + count(f4) + count(f5)",
            ),
        )
    )


DASHBOARD_REFRESH = chart_totals(DASHBOARD_HISTORY)
