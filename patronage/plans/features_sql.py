"""Expected results of the `features` jobs as DuckDB SQL queries, using the default settings."""

from patronage.plans.ingest_sql import loaded_rows, build_latest_records_query

REFERENCE_TIME = "TIMESTAMPTZ '2018-08-31 00:00:00+00'"


def days_between(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS BIGINT)"


ORDERS_WITH_PERSON = """
SELECT order_id, customer_unique_id, order_purchase_timestamp AS bought_at
FROM shop_orders JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) USING (customer_id)
WHERE customer_unique_id IS NOT NULL
"""

LINES = f"""
SELECT order_id, customer_unique_id, bought_at, price, price + freight_value AS gross
FROM order_items JOIN ({ORDERS_WITH_PERSON}) USING (order_id)
"""

PAYMENT_TOTALS = """
SELECT order_id, round(coalesce(sum(payment_value), 0), 2) AS total_payment_value,
       coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS payment_types,
       max(payment_installments) AS installments
FROM order_payments GROUP BY ALL
"""

ACCOUNT_MAP = """
SELECT *, nullif(count(customer_unique_id) OVER (PARTITION BY customer_unique_id), 0) AS person_accounts
FROM (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers)
"""

LINE_ITEMS = f"""
SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status,
       order_purchase_timestamp AS purchase_ts, price, freight_value, price + freight_value AS gross_item_value,
       total_payment_value, payment_types, installments
FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN ({PAYMENT_TOTALS}) USING (order_id)
WHERE customer_id IS NOT NULL
"""

CUSTOMER_WIDE = f"""
SELECT customer_unique_id, min(bought_at) AS first_purchase, max(bought_at) AS last_purchase,
       count(DISTINCT order_id) AS orders_count, round(coalesce(sum(gross), 0), 2) AS total_gross,
       avg(price) AS avg_item_price
FROM ({LINES}) GROUP BY ALL
"""


def _build_rfm_query(as_of: str) -> str:
    return f"""
    SELECT customer_unique_id, {days_between("last_purchase", as_of)} AS recency,
           orders_count AS frequency, total_gross AS monetary
    FROM ({CUSTOMER_WIDE})
    """


RFM = _build_rfm_query(REFERENCE_TIME)

TIMING_FEATURES = f"""
SELECT customer_unique_id, {days_between("first_purchase", "last_purchase")} AS lifetime_days,
       lifetime_days / orders_count AS avg_purchase_interval
FROM ({CUSTOMER_WIDE})
"""

PAYMENT_FEATURES = f"""
SELECT customer_unique_id, avg(payment_installments) AS avg_installments,
       count(*) FILTER (payment_type = 'credit_card') / count(*) AS credit_share,
       count(DISTINCT payment_type) AS payment_variety
FROM order_payments JOIN ({ORDERS_WITH_PERSON}) USING (order_id) GROUP BY ALL
"""

REVIEW_FEATURES = f"""
SELECT customer_unique_id, avg(review_score) AS avg_review_score,
       count(*) FILTER (review_score <= 2) / count(*) AS bad_review_rate
FROM order_reviews JOIN ({ORDERS_WITH_PERSON}) USING (order_id) GROUP BY ALL
"""


def build_features_query(as_of: str) -> str:
    """Build the query for the ten customer features and ``has_review_score``, with recency relative to ``as_of``."""
    return f"""
    SELECT customer_unique_id, recency, frequency, monetary, lifetime_days, avg_purchase_interval,
           coalesce(reviewed.avg_review_score, avg(reviewed.avg_review_score) OVER ()) AS avg_review_score,
           coalesce(bad_review_rate, 0) AS bad_review_rate, coalesce(avg_installments, 0) AS avg_installments,
           coalesce(credit_share, 0) AS credit_share, coalesce(payment_variety, 1) AS payment_variety,
           reviewed.avg_review_score IS NOT NULL AS has_review_score
    FROM ({_build_rfm_query(as_of)})
    JOIN ({TIMING_FEATURES}) USING (customer_unique_id)
    LEFT JOIN ({REVIEW_FEATURES}) reviewed USING (customer_unique_id)
    LEFT JOIN ({PAYMENT_FEATURES}) USING (customer_unique_id)
    """


CUSTOMER_FEATURES = (
    f"SELECT * EXCLUDE (has_review_score) FROM ({build_features_query(REFERENCE_TIME)})"
)

FEATURES_FROM_CSV = f"""
WITH shop_orders AS ({build_latest_records_query("shop_orders", "order_id")}),
     shop_customers AS ({build_latest_records_query("shop_customers", "customer_id")}),
     order_items AS ({loaded_rows("order_items")}),
     order_payments AS ({loaded_rows("order_payments")}),
     order_reviews AS ({loaded_rows("order_reviews")})
{CUSTOMER_FEATURES}
"""

STAGE_STATS = f"""
SELECT 'line_items' AS stage, count(*) AS row_count, 18 AS column_count,
       round(coalesce(sum(gross_item_value), 0), 2) AS gross_total
FROM ({LINE_ITEMS})
UNION ALL SELECT 'customer_wide', count(*), 6, round(coalesce(sum(total_gross), 0), 2) FROM ({CUSTOMER_WIDE})
UNION ALL SELECT 'customer_features', count(*), 11, round(coalesce(sum(monetary), 0), 2) FROM ({CUSTOMER_FEATURES})
"""
