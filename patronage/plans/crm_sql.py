"""DuckDB reference query for the `crm` job, assuming default settings and an empty initial audience."""

AUDIENCE_CHANGES = """
WITH audience AS (
    SELECT score_date, customer_unique_id,
           CASE WHEN clv_ml_pred >= quantile_cont(clv_ml_pred, 0.95) OVER run THEN 'Top 5%'
                WHEN clv_ml_pred >= quantile_cont(clv_ml_pred, 0.80) OVER run THEN 'Top 20%'
                WHEN clv_ml_pred >= quantile_cont(clv_ml_pred, 0.50) OVER run THEN 'Mid 50%'
                ELSE 'Bottom 50%' END AS clv_tier
    FROM score_snapshots SEMI JOIN crm_segments USING (customer_unique_id)
    WHERE clv_ml_pred IS NOT NULL WINDOW run AS (PARTITION BY score_date)
), history AS (
    SELECT *, lag(clv_tier) OVER (PARTITION BY customer_unique_id ORDER BY score_date) AS previous_tier
    FROM (FROM crm_segments, (SELECT DISTINCT score_date FROM score_snapshots))
    LEFT JOIN audience USING (score_date, customer_unique_id)
)
SELECT score_date, customer_unique_id,
       CASE WHEN previous_tier IS NULL THEN 'insert' WHEN clv_tier IS NULL THEN 'delete' ELSE 'update' END change_type,
       previous_tier, clv_tier,
       CASE WHEN clv_tier = 'Top 5%' THEN 'VIP_FREE_SHIP' WHEN clv_tier = 'Top 20%' THEN 'STEP_DISCOUNT'
            WHEN clv_tier IS NOT NULL THEN 'LIGHT_EDM' END AS policy_code,
       CASE WHEN clv_tier IS NULL THEN NULL WHEN segment = 0 THEN 'repurchase_incentive'
            WHEN segment = 1 THEN 'service_recovery' WHEN segment = 2 THEN 'membership_and_previews'
            END AS segment_strategy
FROM history WHERE previous_tier IS DISTINCT FROM clv_tier
"""
