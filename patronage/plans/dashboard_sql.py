"""DuckDB reference queries for the `dashboard` jobs, assuming default settings."""

from patronage.plans.features_sql import CUSTOMER_FEATURES
from patronage.plans.scores_sql import SCORE_SORT_ORDER, LATEST_SCORES, histogram

CUSTOMER_VIEW = f"""
SELECT * FROM crm_segments
LEFT JOIN ({CUSTOMER_FEATURES}) USING (customer_unique_id)
LEFT JOIN ({LATEST_SCORES}) USING (customer_unique_id)
"""

FILTER_OPTIONS = f"""
SELECT coalesce(array_to_string(list_sort(list_distinct(list(segment))), ','), '') AS segments,
       min(clv_ml_pred) AS min_clv, max(clv_ml_pred) AS max_clv
FROM crm_segments LEFT JOIN ({LATEST_SCORES}) USING (customer_unique_id)
"""

SELECTION = f"SELECT * FROM crm_segments JOIN ({LATEST_SCORES}) USING (customer_unique_id) WHERE segment IS NOT NULL"

SELECTION_HISTOGRAM = histogram(f"SELECT clv_ml_pred FROM ({SELECTION})", 50)


def build_kpi_query(selection_query: str, segment_count_expr: str) -> str:
    """Build the KPI query for the given customer selection."""
    return f"""
    SELECT count(*) AS customers, avg(clv_ml_pred) AS avg_clv,
           sum(clv_ml_pred) FILTER (place <= greatest(1, n // 10)) / nullif(sum(clv_ml_pred), 0) AS top10_share,
           {segment_count_expr} AS segments_shown
    FROM (SELECT *, row_number() OVER ({SCORE_SORT_ORDER}) AS place, count(*) OVER () AS n FROM ({selection_query}))
    """


KPIS = build_kpi_query(SELECTION, "(SELECT count(DISTINCT segment) FROM crm_segments)")

CUSTOMER_DETAILS = f"""
SELECT customer_unique_id, segment, clv_ml_pred,
       recency, frequency, monetary, avg_review_score, bad_review_rate, credit_share
FROM ({CUSTOMER_VIEW})
"""
