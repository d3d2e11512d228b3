"""DuckDB reference queries for the `experiments` jobs that involve no randomization or model fitting."""

from patronage.columns import FEATURES
from patronage.plans.scores_sql import SCORE_SORT_ORDER, LATEST_SCORES
from patronage.plans.training_data_sql import FEATURE_NAMES, build_point_in_time_query

_MEMBERS = """
SELECT * REPLACE (coalesce(revenue, 0) AS revenue), CAST(assign = 'T' AS INT) AS treat FROM campaign_members
"""
_SCORED_MEMBERS = (
    f"SELECT * FROM ({_MEMBERS}) JOIN ({LATEST_SCORES}) USING (customer_unique_id)"
)
_INCREMENTAL_REVENUE = "sum(revenue * treat) - sum(revenue * (1 - treat)) * avg(treat) / (1 - avg(treat) + 1e-9)"

ARM_COUNTS = "SELECT segment, clv_tier, assign, count(*) AS members FROM campaign_members GROUP BY ALL"

ARMS_BY_STRATUM = """
SELECT segment, clv_tier, count(*) FILTER (assign = 'C') AS control, count(*) FILTER (assign = 'T') AS treated,
       count(*) AS members
FROM campaign_members GROUP BY ALL
"""

ARMS_BY_TIER = """
SELECT clv_tier, assign, count(*) AS members, count(DISTINCT segment) AS segments,
       members / segments AS mean_per_segment
FROM campaign_members GROUP BY clv_tier, assign
"""

FEATURE_BALANCE = f"""
WITH observed AS (
    SELECT feature, if(treat = 1, value, NULL) AS t, if(treat = 0, value, NULL) AS c
    FROM (SELECT * FROM ({build_point_in_time_query("2018-08-31")}) JOIN ({_MEMBERS}) USING (customer_unique_id))
    UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
)
SELECT feature, count(t) AS treated, count(c) AS control, avg(t) AS mean_treated, avg(c) AS mean_control,
       (avg(t) - avg(c)) / nullif(sqrt((var_samp(t) + var_samp(c)) / 2), 0) AS std_difference
FROM ({FEATURE_NAMES}) LEFT JOIN observed USING (feature) GROUP BY ALL
"""

QINI_POINTS = f"""
SELECT *, treated_revenue - control_revenue * treated / greatest(control, 1) AS qini
FROM (
    SELECT customer_unique_id, row_number() OVER best AS score_rank, clv_ml_pred,
           count(*) FILTER (treat = 1) OVER best AS treated, count(*) FILTER (treat = 0) OVER best AS control,
           round(sum(revenue * treat) OVER best, 2) AS treated_revenue,
           round(sum(revenue * (1 - treat)) OVER best, 2) AS control_revenue
    FROM ({_SCORED_MEMBERS}) WINDOW best AS ({SCORE_SORT_ORDER})
)
"""

_TARGETED = f"""
SELECT *, quantile_cont(clv_ml_pred, 0.8) OVER () AS threshold FROM ({_SCORED_MEMBERS}) QUALIFY clv_ml_pred >= threshold
"""
TARGETS = f"SELECT customer_unique_id, clv_ml_pred, threshold, treat, policy_code, expected_cost FROM ({_TARGETED})"

EVALUATION = f"""
WITH points AS ({QINI_POINTS})
SELECT (SELECT count(*) FROM points) AS members,
       (SELECT (sum(qini) - (arg_min(qini, score_rank) + arg_max(qini, score_rank)) / 2) / count(*)
        FROM points) AS qini_auc,
       max(threshold) AS threshold, count(*) AS targeted, {_INCREMENTAL_REVENUE} AS incremental_revenue,
       sum(expected_cost) AS cost, incremental_revenue - cost AS profit
FROM ({_TARGETED})
"""

PROFIT_CURVE = f"""
WITH members AS ({_SCORED_MEMBERS}),
depths AS (
    SELECT CAST(top_percent AS INT) AS top_percent,
           scores[CAST(ceil((len(scores) - 1) * (100 - top_percent) / 100) AS BIGINT) + 1] AS min_score
    FROM (SELECT list(clv_ml_pred ORDER BY clv_ml_pred) AS scores, unnest(range(5, 101, 5)) AS top_percent FROM members)
)
SELECT top_percent, min_score, count(*) AS targeted, {_INCREMENTAL_REVENUE} AS incremental_revenue,
       incremental_revenue - sum(expected_cost) AS profit,
       incremental_revenue - sum(expected_cost * treat) AS treated_profit,
       treated_profit / nullif(sum(expected_cost * treat), 0) AS roi
FROM depths JOIN members ON clv_ml_pred >= min_score GROUP BY top_percent, min_score
"""

STRATUM_EFFECTS = f"""
SELECT segment, clv_tier, count(t) AS treated, count(c) AS control, avg(t) AS mean_treated, avg(c) AS mean_control,
       avg(t) - avg(c) AS uplift, sqrt(var_samp(t) / count(t) + var_samp(c) / count(c)) AS std_error,
       uplift - avg(expected_cost) FILTER (treat = 1) AS net_uplift
FROM (SELECT *, if(treat = 1, revenue, NULL) AS t, if(treat = 0, revenue, NULL) AS c FROM ({_MEMBERS}))
GROUP BY segment, clv_tier
"""
