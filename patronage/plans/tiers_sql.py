"""DuckDB SQL reference queries for the exact results of the `tiers` jobs, using the default settings."""

from patronage.plans.scores_sql import LATEST_SCORES

_SEGMENTS_WITH_SCORES = (
    f"crm_segments LEFT JOIN ({LATEST_SCORES}) USING (customer_unique_id)"
)
_TIER = """
CASE WHEN clv_ml_pred >= quantile_cont(clv_ml_pred, 0.95) OVER peers THEN 'Top 5%'
     WHEN clv_ml_pred >= quantile_cont(clv_ml_pred, 0.80) OVER peers THEN 'Top 20%'
     WHEN clv_ml_pred >= quantile_cont(clv_ml_pred, 0.50) OVER peers THEN 'Mid 50%'
     WHEN clv_ml_pred IS NOT NULL THEN 'Bottom 50%' END
"""

LABELED_CUSTOMERS = f"""
SELECT *, {_TIER} AS clv_tier,
       CASE segment WHEN 0 THEN 'repurchase_incentive' WHEN 1 THEN 'service_recovery'
                    WHEN 2 THEN 'membership_and_previews' END AS segment_strategy
FROM {_SEGMENTS_WITH_SCORES} WINDOW peers AS ()
"""

TIER_SHARES = f"""
WITH labeled AS ({LABELED_CUSTOMERS})
SELECT clv_tier,
       CASE clv_tier WHEN 'Top 5%' THEN (SELECT quantile_cont(clv_ml_pred, 0.95) FROM labeled)
                     WHEN 'Top 20%' THEN (SELECT quantile_cont(clv_ml_pred, 0.80) FROM labeled)
                     WHEN 'Mid 50%' THEN (SELECT quantile_cont(clv_ml_pred, 0.50) FROM labeled) END AS cutoff,
       count(*) AS customers, count(*) / (SELECT count(*) FROM crm_segments) AS share
FROM labeled WHERE clv_tier IS NOT NULL GROUP BY clv_tier
"""

TIER_MATRIX = f"""
SELECT segment, clv_tier, avg(clv_ml_pred) AS avg_clv, count(*) AS customers
FROM ({LABELED_CUSTOMERS}) WHERE segment IS NOT NULL AND clv_tier IS NOT NULL GROUP BY ALL
"""

TIER_PIVOT = f"""
SELECT segment,
       max(avg_clv) FILTER (clv_tier = 'Top 5%') AS top_5, max(avg_clv) FILTER (clv_tier = 'Top 20%') AS top_20,
       max(avg_clv) FILTER (clv_tier = 'Mid 50%') AS mid_50, max(avg_clv) FILTER (clv_tier = 'Bottom 50%') AS bottom_50
FROM ({TIER_MATRIX}) GROUP BY ALL
"""

SEGMENT_QUANTILES = f"""
SELECT segment, count(clv_ml_pred) AS scored, quantile_cont(clv_ml_pred, 0.95) AS top5,
       quantile_cont(clv_ml_pred, 0.80) AS top20, quantile_cont(clv_ml_pred, 0.50) AS mid50
FROM {_SEGMENTS_WITH_SCORES} WHERE segment IS NOT NULL GROUP BY ALL
"""

TIER_TRANSITIONS = f"""
WITH standings AS (
    SELECT customer_unique_id, score_date, clv_ml_pred, coalesce({_TIER}, 'Unscored') AS to_tier
    FROM (SELECT *, unnest((SELECT list(DISTINCT score_date) FROM score_snapshots)) AS score_date FROM crm_segments)
    LEFT JOIN score_snapshots USING (customer_unique_id, score_date)
    WINDOW peers AS (PARTITION BY score_date)
), moves AS (
    SELECT *, lag(to_tier) OVER history AS from_tier, clv_ml_pred - lag(clv_ml_pred) OVER history AS change
    FROM standings WINDOW history AS (PARTITION BY customer_unique_id ORDER BY score_date)
)
SELECT score_date, from_tier, to_tier, count(*) AS customers, avg(change) AS avg_change
FROM moves WHERE from_tier IS NOT NULL GROUP BY ALL
"""

BUDGET_SHARES = f"""
SELECT *, CASE WHEN bool_and(high_value) OVER () THEN 1.0 WHEN high_value THEN 0.7 ELSE 0.3 END
          / count(*) OVER (PARTITION BY high_value) AS budget_share
FROM (SELECT *, clv_ml_pred >= quantile_cont(clv_ml_pred, 0.75) OVER () AS high_value FROM ({LATEST_SCORES}))
"""
