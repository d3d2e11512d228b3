"""Expected result of the `report` job as a DuckDB SQL query, using the default settings."""

from patronage.plans.experiments_sql import ARMS_BY_TIER
from patronage.plans.scores_sql import ACCURACY, HISTOGRAMS
from patronage.plans.segments_sql import SEGMENT_SIZES
from patronage.plans.tiers_sql import TIER_MATRIX

REPORT_CELLS = f"""
SELECT 'segments' AS section, CAST(segment AS TEXT) AS row_key, 'customers' AS column_key,
       CAST(customers AS DOUBLE) AS cell_value
FROM ({SEGMENT_SIZES})
UNION ALL SELECT 'accuracy', CAST(score_date AS TEXT), unnest(['mae', 'spearman']), unnest([mae, spearman])
          FROM ({ACCURACY})
UNION ALL SELECT 'distribution', CAST(bin AS TEXT), 'customers', customers FROM ({HISTOGRAMS}) WHERE variant = 'raw'
UNION ALL SELECT 'matrix', CAST(segment AS TEXT), clv_tier, avg_clv FROM ({TIER_MATRIX})
UNION ALL SELECT 'allocation', clv_tier, assign, mean_per_segment FROM ({ARMS_BY_TIER})
"""
