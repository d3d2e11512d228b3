"""DuckDB SQL reference queries for the `training_data` jobs, using the default settings."""

from patronage.columns import FEATURES
from patronage.plans.features_sql import (
    CUSTOMER_FEATURES,
    LINES,
    REFERENCE_TIME,
    build_features_query,
    days_between,
)

_CUTOFFS = "VALUES (DATE '2018-08-31'), (DATE '2018-05-31'), (DATE '2018-02-28')"
# Fractional days from the cutoff (00:00 UTC) to the purchase.
_DAYS_AFTER = "(epoch_us(bought_at) - epoch_us(ref_date)) / 86400e6"

PEOPLE = "SELECT DISTINCT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL"
FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature"


def build_window_lines_query(cutoffs_sql: str, start_day: int, end_day: int) -> str:
    """Build a query joining order lines to each cutoff where the day offset is in ``(start_day, end_day]``."""
    return f"""
    SELECT * FROM ({LINES}) JOIN ({cutoffs_sql}) cutoffs(ref_date) ON {_DAYS_AFTER} > {start_day} AND {_DAYS_AFTER} <= {end_day}
    """


def build_labels_query(cutoffs_sql: str) -> str:
    return f"""
    SELECT customer_unique_id, round(coalesce(sum(gross), 0), 2) AS future_spend,
           count(DISTINCT order_id) AS future_orders, ref_date
    FROM (SELECT *, unnest((SELECT list(day) FROM ({cutoffs_sql}) cutoffs(day))) AS ref_date FROM ({PEOPLE}))
    LEFT JOIN ({build_window_lines_query(cutoffs_sql, 0, 180)}) USING (customer_unique_id, ref_date)
    GROUP BY ALL
    """


SPEND_LABELS = f"SELECT *, 180 AS horizon_days FROM ({build_labels_query(_CUTOFFS)}) WHERE ref_date = '2018-08-31'"

LABEL_RATES = f"""
SELECT ref_date, CAST(row_number() OVER (ORDER BY ref_date DESC) AS INT) AS split_no,
       count(customer_unique_id) AS people, count(*) FILTER (future_spend > 0) AS spenders,
       spenders / nullif(people, 0) AS label_rate, round(coalesce(sum(future_spend), 0), 2) AS total_future_spend,
       CAST(coalesce(sum(future_orders), 0) AS BIGINT) AS total_future_orders
FROM ({_CUTOFFS}) cutoffs(ref_date) LEFT JOIN ({build_labels_query(_CUTOFFS)}) USING (ref_date)
GROUP BY ref_date
"""

TRAINING_SET = f"""
SELECT features.*, future_spend
FROM ({CUSTOMER_FEATURES}) features JOIN ({build_labels_query(_CUTOFFS)}) USING (customer_unique_id)
WHERE ref_date = '2018-02-28'
"""


def build_point_in_time_query(cutoff: str) -> str:
    cutoff_ts = f"TIMESTAMPTZ '{cutoff} 00:00:00+00'"
    return f"""
    WITH placed AS (SELECT * FROM shop_orders WHERE order_purchase_timestamp <= {cutoff_ts}),
         answered AS (SELECT * FROM order_reviews WHERE review_answer_timestamp <= {cutoff_ts})
    SELECT DATE '{cutoff}' AS ref_date, * FROM (
        WITH shop_orders AS (FROM placed), order_reviews AS (FROM answered) {build_features_query(cutoff_ts)}
    )
    """


POINT_IN_TIME_TRAINING_SET = f"""
SELECT known.* EXCLUDE (has_review_score), future_spend
FROM (({build_point_in_time_query("2018-02-28")})
      UNION ALL ({build_point_in_time_query("2018-05-31")})
      UNION ALL ({build_point_in_time_query("2018-08-31")})) known
JOIN ({build_labels_query(_CUTOFFS)}) USING (ref_date, customer_unique_id)
"""

TRAILING_RFM = f"""
SELECT ref_date, customer_unique_id, {days_between("max(bought_at)", "ref_date")} AS recency,
       count(DISTINCT order_id) AS frequency, round(coalesce(sum(gross), 0), 2) AS monetary
FROM ({build_window_lines_query(_CUTOFFS, -180, 0)}) GROUP BY ref_date, customer_unique_id
"""

DISCOUNTED_MARGIN = f"""
SELECT customer_unique_id, coalesce(sum(0.35 * gross), 0) AS future_margin,
       coalesce(sum(0.35 * gross / pow(1.1, floor({_DAYS_AFTER}) / 365)), 0) AS discounted_margin
FROM ({PEOPLE}) LEFT JOIN ({build_window_lines_query("VALUES (DATE '2018-08-31')", 0, 180)}) USING (customer_unique_id)
GROUP BY ALL
"""

REPEAT_PURCHASES = f"""
WITH days AS (
    SELECT customer_unique_id, CAST(make_timestamp(epoch_us(bought_at)) AS DATE) AS day,
           coalesce(sum(gross), 0) AS spent
    FROM ({LINES}) WHERE bought_at <= {REFERENCE_TIME} GROUP BY ALL
)
SELECT customer_unique_id, count(*) - 1 AS repeat_days, max(day) - min(day) AS span_days,
       DATE '2018-08-31' - min(day) AS age_days, avg(spent) FILTER (day > first_day) AS avg_repeat_value
FROM (SELECT *, min(day) OVER (PARTITION BY customer_unique_id) AS first_day FROM days)
GROUP BY ALL
"""

EXACT_MONTHLY_BUYERS = f"""
WITH month_ends AS (SELECT last_day(DATE '2016-09-01' + to_months(CAST(range AS INT))) AS ref_date FROM range(24))
SELECT ref_date, count(order_id) AS line_count, count(DISTINCT customer_unique_id) AS buyers,
       count(DISTINCT order_id) AS order_count
FROM month_ends LEFT JOIN ({build_window_lines_query("FROM month_ends", 0, 180)}) USING (ref_date)
GROUP BY ALL
"""


def build_psi_query(key: str, keys_sql: str, values_sql: str) -> str:
    """Build a query for the PSI per ``key``. ``values_sql`` must return the key, ``is_base`` and non-null ``value``."""
    return f"""
    WITH observed AS ({values_sql}),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY value) AS place,
               count(*) OVER (PARTITION BY {key}) AS n
        FROM observed WHERE is_base
    ), deciles AS (
        SELECT {key}, list(DISTINCT value) AS edges FROM ranked
        WHERE list_contains([(k * n + 9) // 10 FOR k IN range(1, 10)], place) GROUP BY ALL
    ), bins AS (
        SELECT {key}, len([edge FOR edge IN edges IF edge < value]) AS bin,
               count(*) FILTER (is_base) AS base, count(*) FILTER (NOT is_base) AS later
        FROM observed LEFT JOIN deciles USING ({key}) GROUP BY ALL
    ), shares AS (
        SELECT *, greatest(base / sum(base) OVER side, 0.0001) AS b, greatest(later / sum(later) OVER side, 0.0001) AS c
        FROM bins WINDOW side AS (PARTITION BY {key})
    )
    SELECT {key}, CAST(coalesce(sum(base), 0) AS BIGINT) AS base_people,
           CAST(coalesce(sum(later), 0) AS BIGINT) AS current_people,
           CASE WHEN base_people > 0 AND current_people > 0 THEN sum((c - b) * ln(c / b)) END AS psi
    FROM ({keys_sql}) LEFT JOIN shares USING ({key}) GROUP BY {key}
    """


_FEATURE_VALUES = f"""
SELECT feature, ref_date = '2018-05-31' AS is_base, round(value, 6) AS value
FROM (({build_point_in_time_query("2018-05-31")}) UNION ALL ({build_point_in_time_query("2018-08-31")}))
UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
WHERE has_review_score OR feature <> 'avg_review_score'
"""

FEATURE_DRIFT = build_psi_query("feature", FEATURE_NAMES, _FEATURE_VALUES)
