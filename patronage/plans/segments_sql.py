"""DuckDB SQL reference queries for the `segments` jobs that do not fit a model."""

from patronage.columns import CLUSTER_FEATURES, PROFILE_FEATURES
from patronage.plans.features_sql import CUSTOMER_FEATURES

_Z_SCORE = "if(stddev_pop({0}) OVER () > 1e-12, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER (), 0)"

Z_SCORES = f"""
SELECT customer_unique_id, {", ".join(f"{_Z_SCORE.format(name)} AS z_{name}" for name in CLUSTER_FEATURES)}
FROM ({CUSTOMER_FEATURES}) WHERE recency IS NOT NULL AND avg_review_score IS NOT NULL
"""

PROFILES = f"""
SELECT segment, {", ".join(f"round_even(avg({name}) * 100, 0) / 100 AS {name}" for name in PROFILE_FEATURES)},
       count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM ({CUSTOMER_FEATURES}) JOIN crm_segments USING (customer_unique_id)
GROUP BY segment QUALIFY segment IS NOT NULL
"""

SEGMENT_SIZES = "SELECT segment, count(*) AS customers FROM crm_segments WHERE segment IS NOT NULL GROUP BY ALL"

NOISE_SUMMARY = """
SELECT count(*) AS customers, count(DISTINCT segment) FILTER (segment >= 0) AS segments,
       count(*) FILTER (segment = -1) AS noise_customers, noise_customers / nullif(customers, 0) AS noise_share
FROM crm_segments
"""
