"""DuckDB SQL for the expected contents of the `customers` streaming tables once all rows have arrived."""

from patronage.plans.features_sql import (
    CUSTOMER_WIDE,
    ORDERS_WITH_PERSON,
    RFM,
    REVIEW_FEATURES,
    days_between,
)
from patronage.plans.training_data_sql import build_window_lines_query

CURRENT_RFM = f"""
SELECT customer_unique_id, last_purchase, recency, frequency, monetary
FROM ({CUSTOMER_WIDE}) JOIN ({RFM}) USING (customer_unique_id)
"""

CURRENT_SATISFACTION = f"""
SELECT customer_unique_id, count(*) AS reviews, avg_review_score, bad_review_rate,
       max(review_answer_timestamp) FILTER (review_score <= 2) AS last_bad_review
FROM order_reviews JOIN ({ORDERS_WITH_PERSON}) USING (order_id) JOIN ({REVIEW_FEATURES}) USING (customer_unique_id)
GROUP BY ALL
"""

LATEST_SCORES = """
SELECT customer_unique_id, score_date, clv_ml_pred FROM score_snapshots WHERE clv_ml_pred IS NOT NULL
QUALIFY score_date = max(score_date) OVER (PARTITION BY customer_unique_id)
"""

CAMPAIGN_WEEKS = f"""
SELECT ref_date + CAST({days_between("ref_date", "bought_at")} // 7 * 7 AS INT) AS week_start, assign,
       count(*) AS line_count, count(DISTINCT customer_unique_id) AS buyers, round(coalesce(sum(gross), 0), 2) AS gross
FROM ({build_window_lines_query("VALUES (DATE '2018-08-31')", 0, 180)}) JOIN campaign_members USING (customer_unique_id)
GROUP BY ALL
"""
