"""Expected results of the `scores` jobs as DuckDB SQL queries, using the default settings."""

from patronage.plans.training_data_sql import build_labels_query, build_psi_query

LATEST_SNAPSHOT = "SELECT * FROM score_snapshots WHERE score_date = (SELECT max(score_date) FROM score_snapshots)"
LATEST_SCORES = f"SELECT customer_unique_id, clv_ml_pred FROM ({LATEST_SNAPSHOT}) WHERE clv_ml_pred IS NOT NULL"
SCORE_SORT_ORDER = "ORDER BY clv_ml_pred DESC, customer_unique_id"

SUMMARY = """
SELECT score_date, count(score) AS scored, count(*) - count(score) AS missing,
       count(*) FILTER (score = 0) AS zeros, count(*) FILTER (score < 0) AS negatives,
       avg(score) AS mean_clv, stddev_samp(score) AS std_clv, min(score) AS min_clv,
       quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75,
       quantile_cont(score, 0.9) AS p90, quantile_cont(score, 0.99) AS p99, quantile_cont(score, 0.999) AS p999,
       max(score) AS max_clv
FROM (SELECT score_date, clv_ml_pred AS score FROM score_snapshots) GROUP BY ALL
"""


def histogram(values_query: str, bins: int) -> str:
    """Build an equal-width histogram query over the single column returned by ``values_query``."""
    return f"""
    WITH observed(value) AS ({values_query}),
    extent AS (SELECT min(value) AS low, max(value) AS high, if(low = high, 1, {bins}) AS bins FROM observed),
    bounds AS (
        SELECT CAST(bin AS INT) AS bin, bin = bins AS is_last, low + (bin - 1) * ((high - low) / bins) AS bin_low,
               if(is_last, high, low + bin * ((high - low) / bins)) AS bin_high
        FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM extent WHERE low IS NOT NULL)
    )
    SELECT bin, bin_low, bin_high, count(value) AS customers
    FROM bounds LEFT JOIN observed ON value >= bin_low AND (value < bin_high OR is_last) GROUP BY ALL
    """


HISTOGRAMS = f"""
SELECT 'raw' AS variant, * FROM ({histogram(f"SELECT clv_ml_pred FROM ({LATEST_SCORES})", 100)})
UNION ALL
SELECT 'clipped', * FROM ({histogram(f"SELECT greatest(clv_ml_pred, 0) FROM ({LATEST_SCORES})", 100)})
"""

UPPER_HALF_HISTOGRAM = histogram(
    f"SELECT clv_ml_pred FROM ({LATEST_SCORES}) QUALIFY clv_ml_pred > median(clv_ml_pred) OVER ()",
    50,
)

TOP_TEN = f"""
SELECT CAST(row_number() OVER ({SCORE_SORT_ORDER}) AS INT) AS score_rank, * FROM ({LATEST_SCORES}) QUALIFY score_rank <= 10
"""

CONCENTRATION = f"""
SELECT score_date, count(*) AS scored, avg(clv_ml_pred) FILTER (place <= n // 100) AS top1_mean,
       sum(clv_ml_pred) FILTER (place <= greatest(1, n // 10)) / nullif(sum(clv_ml_pred), 0) AS top10_share,
       sum(clv_ml_pred) FILTER (place <= greatest(1, n // 5)) / nullif(sum(clv_ml_pred), 0) AS top20_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY score_date {SCORE_SORT_ORDER}) AS place,
           count(*) OVER (PARTITION BY score_date) AS n
    FROM score_snapshots WHERE clv_ml_pred IS NOT NULL
) GROUP BY ALL
"""

CONCENTRATION_CURVE = f"""
SELECT customer_unique_id, row_number() OVER best AS score_rank, clv_ml_pred,
       percent_rank() OVER best AS population_share,
       sum(clv_ml_pred) OVER best / nullif(sum(clv_ml_pred) OVER (), 0) AS cum_share
FROM ({LATEST_SCORES}) JOIN crm_segments USING (customer_unique_id) WINDOW best AS ({SCORE_SORT_ORDER})
"""

_LATER_DATES = "SELECT DISTINCT score_date FROM score_snapshots QUALIFY score_date > min(score_date) OVER ()"
_COMPARED_SCORES = f"""
SELECT later.score_date, scored.score_date <> later.score_date AS is_base, clv_ml_pred AS value
FROM ({_LATER_DATES}) later
JOIN score_snapshots scored ON scored.score_date IN (later.score_date, (SELECT min(score_date) FROM score_snapshots))
WHERE clv_ml_pred IS NOT NULL
"""
SCORE_DRIFT = build_psi_query("score_date", _LATER_DATES, _COMPARED_SCORES)

_OUTCOMES = f"""
SELECT score_date, customer_unique_id, clv_ml_pred, future_spend
FROM score_snapshots JOIN ({build_labels_query("SELECT DISTINCT score_date FROM score_snapshots")}) USING (customer_unique_id)
WHERE ref_date = score_date AND clv_ml_pred IS NOT NULL
"""
_AVERAGE_RANK = """
rank() OVER (PARTITION BY score_date ORDER BY {0}) + (count(*) OVER (PARTITION BY score_date, {0}) - 1) / 2
"""

ACCURACY = f"""
WITH ranked AS (
    SELECT *, {_AVERAGE_RANK.format("future_spend")} AS spend_rank, {_AVERAGE_RANK.format("clv_ml_pred")} AS score_rank
    FROM ({_OUTCOMES})
), measured AS (
    SELECT score_date, count(*) AS people, avg(abs(future_spend - clv_ml_pred / 0.35)) AS mae,
           nullif(corr(spend_rank, score_rank), 'NaN') AS spearman
    FROM ranked GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY spearman DESC NULLS LAST, score_date) = 1 AS is_best FROM measured
"""

DECILE_LIFT = f"""
SELECT decile, count(*) AS customers, avg(clv_ml_pred) AS avg_clv, avg(0.35 * future_spend) AS avg_margin,
       avg_margin / nullif(max(overall_margin), 0) AS lift
FROM (
    SELECT *, CAST(10 * (row_number() OVER ({SCORE_SORT_ORDER}) - 1) // count(*) OVER () + 1 AS INT) AS decile,
           avg(0.35 * future_spend) OVER () AS overall_margin
    FROM ({_OUTCOMES}) WHERE score_date = (SELECT max(score_date) FROM score_snapshots)
) GROUP BY decile
"""
