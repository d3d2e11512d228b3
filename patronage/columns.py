"""Column and tier names shared across the package."""

ORDER = "order_id"
ACCOUNT_ID = "customer_id"
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASE_TIME = "purchase_ts"
CUTOFF = "ref_date"
LABEL = "future_spend"
PREDICTION = "predicted_spend"
SCORE = "clv_ml_pred"
SCORE_DATE = "score_date"
SEGMENT = "segment"
KMEANS_SEGMENT = "segment_kmeans"
DENSITY_SEGMENT = "segment_hdbscan"
TIER = "clv_tier"
EXPERIMENT_ARM = "assign"

TOP_TIER = "Top 5%"
HIGH_TIER = "Top 20%"
MIDDLE_TIER = "Mid 50%"
BOTTOM_TIER = "Bottom 50%"

# Input features of the value model, in the order that the model stores them.
FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "lifetime_days",
    "avg_purchase_interval",
    "avg_review_score",
    "bad_review_rate",
    "avg_installments",
    "credit_share",
    "payment_variety",
)

# Features used for customer segmentation.
CLUSTER_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_review_score",
    "credit_share",
    "bad_review_rate",
)

# Features reported in segment and customer profiles.
PROFILE_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_review_score",
    "bad_review_rate",
    "credit_share",
)
