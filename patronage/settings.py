"""Shared job configuration and default values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from patronage.columns import CLUSTER_FEATURES, FEATURES, HIGH_TIER, TOP_TIER
from patronage.functions.dates import rolling_cutoffs

# MLlib generates random numbers per partition, so partition size affects the fitted model just as the seed does.
PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted customer value model."""

    trees: int = 600
    depth: int = 4
    learning_rate: float = 0.03
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    bins: int = 256
    seed: int = 42
    partition_rows: int = PARTITION_ROWS


@dataclass(frozen=True)
class SearchGrid:
    """Hyperparameter search grid for the gradient-boosted model, including the `Boosting` defaults."""

    depths: tuple[int, ...] = (2, 4)
    learning_rates: tuple[float, ...] = (0.03, 0.2)
    trees: tuple[int, ...] = (30, 150, 600)


@dataclass(frozen=True)
class Offer:
    """A marketing offer and its expected cost per customer."""

    policy_code: str = "LIGHT_EDM"
    expected_cost: float = 0.2


@dataclass(frozen=True)
class Selection:
    """Dashboard customer filter. Defaults to all segments and the full score range."""

    segments: tuple[int, ...] | None = None
    scores: tuple[float, float] | None = None


# Marketing strategies by segment: one-time buyers, dissatisfied customers and loyal customers.
STRATEGIES = {
    0: "repurchase_incentive",
    1: "service_recovery",
    2: "membership_and_previews",
}
# Premium offers by tier; all other tiers get the standard offer.
OFFERS = {TOP_TIER: Offer("VIP_FREE_SHIP", 5.0), HIGH_TIER: Offer("STEP_DISCOUNT", 2.0)}
# Feature sets for purchase history (RFM) and for payment and review behaviour.
FEATURE_SETS = {
    "rfm": ("recency", "frequency", "monetary"),
    "habits": (
        "payment_variety",
        "credit_share",
        "avg_installments",
        "bad_review_rate",
        "avg_review_score",
    ),
}


@dataclass(frozen=True)
class Settings:
    """Business and model parameters. Dates used as timestamps are interpreted as 00:00 UTC."""

    reference_date: date = date(2018, 8, 31)
    horizon_days: int = 180
    observation_days: int = 180
    splits: int = 3
    step_months: int = 3
    # Snapshot date for published scores. Defaults to the current UTC date.
    run_date: date | None = None
    # Label cutoff for training a single model. If unset, the weekly run uses the reference date,
    # and jobs that evaluate at the reference date use the latest rolling cutoff with complete labels by then.
    training_cutoff: date | None = None
    # Date through which the order data is complete. Defaults to the latest order date.
    complete_until: date | None = None
    # Path to a feature table that overrides the one in the data directory.
    features_path: str | None = None

    margin_rate: float = 0.35
    annual_discount_rate: float = 0.10

    boosting: Boosting = Boosting()
    search: SearchGrid = SearchGrid()
    model_features: tuple[str, ...] = FEATURES
    feature_sets: Mapping[str, tuple[str, ...]] = field(
        default_factory=FEATURE_SETS.copy
    )

    segment_features: tuple[str, ...] = CLUSTER_FEATURES
    segment_partition_rows: int = PARTITION_ROWS
    min_segments: int = 3
    max_segments: int = 10
    marketing_segments: int = 3
    min_cluster_size: int = 200
    core_neighbours: int = 10

    strategies: Mapping[int, str] = field(default_factory=STRATEGIES.copy)
    offers: Mapping[str, Offer] = field(default_factory=OFFERS.copy)
    standard_offer: Offer = Offer()
    treated_fraction: float = 0.5
    target_quantile: float = 0.80
    high_value_quantile: float = 0.75
    high_value_budget: float = 0.70

    selection: Selection = Selection()
    # Additional named filters available on the dashboard page.
    saved_selections: Mapping[str, Selection] = field(default_factory=dict)
    sample_size: int = 5000

    # Streams process all available files and stop, unless a trigger interval such as "1 minute" is set.
    trigger_interval: str | None = None
    files_per_batch: int = 1000
    # Fixed when a stream first starts. Defaults to the session's shuffle partition count.
    state_partitions: int | None = None

    seed: int = 42

    def __post_init__(self) -> None:
        for name in (
            "horizon_days",
            "observation_days",
            "splits",
            "step_months",
            "margin_rate",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in (
            "treated_fraction",
            "target_quantile",
            "high_value_quantile",
            "high_value_budget",
        ):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        feature_lists = {
            "model_features": self.model_features,
            "segment_features": self.segment_features,
            **self.feature_sets,
        }
        for name, features in feature_lists.items():
            if not features or len(set(features)) < len(features):
                raise ValueError(
                    f"{name} must name at least one feature, and none twice"
                )

    @property
    def cutoffs(self) -> list[date]:
        """The rolling backtest cutoffs, newest first."""
        return rolling_cutoffs(self.reference_date, self.splits, self.step_months)

    @property
    def score_date(self) -> date:
        return self.run_date or datetime.now(UTC).date()


DEFAULTS = Settings()
