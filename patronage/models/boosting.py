"""Gradient-boosted tree model that predicts each customer's future spend."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import FEATURES, LABEL, CUSTOMER_UNIQUE_ID, PREDICTION, SCORE
from patronage.models import binned_rows, histogram_trees, leaf_tables
from patronage.operators.validation import require_columns
from patronage.runtime import repartition_and_sort, materialize
from patronage.settings import Boosting

# Null features are imputed with a value below all real ones, so a tree can isolate them with a split.
MISSING_SENTINEL = -1e9
# Up to this many partitions, per-pass startup overhead dominates, and MLlib's overhead is lower.
FEW_PARTITIONS = 2
_FEATURE_VECTOR_COLUMN = "_features"


@dataclass(frozen=True)
class ValueModel:
    """A fitted tree ensemble with its feature order, training label cutoff and hyperparameters."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    cutoff: date
    boosting: Boosting

    def predict(self, people: DataFrame) -> DataFrame:
        """Add each customer's predicted spend."""
        if not leaf_tables.should_use_lookup_tables(self.trees):
            return self.trees.transform(
                _with_feature_vector(people, self.features)
            ).drop(_FEATURE_VECTOR_COLUMN)
        require_columns(people, self.features, "the feature table")
        inputs = [model_input(name) for name in self.features]
        return people.withColumn(
            PREDICTION, leaf_tables.prediction(people.sparkSession, self.trees, inputs)
        )

    def score(self, people: DataFrame, margin_rate: float) -> DataFrame:
        """Add predicted spend and customer value (spend times margin rate), without clipping or discounting."""
        return self.predict(people).withColumn(SCORE, F.col(PREDICTION) * margin_rate)


def model_input(feature: str) -> Column:
    """Cast a feature to double and replace nulls with `MISSING_SENTINEL`."""
    return F.coalesce(F.col(feature).cast("double"), F.lit(MISSING_SENTINEL))


def _with_feature_vector(people: DataFrame, features: Sequence[str]) -> DataFrame:
    inputs = {f"_{name}": model_input(name) for name in features}
    assembler = VectorAssembler(
        inputCols=list(inputs), outputCol=_FEATURE_VECTOR_COLUMN
    )
    return assembler.transform(
        require_columns(people, features, "the feature table").withColumns(inputs)
    ).drop(*inputs)


def prepare_training_data(
    labeled_df: DataFrame, boosting: Boosting, features: Sequence[str]
) -> DataFrame | None:
    """Return feature vectors and labels for `fit`, or None if the input is empty."""
    row_count = labeled_df.count()
    if not row_count:
        return None
    partitioned_df = repartition_and_sort(
        labeled_df, CUSTOMER_UNIQUE_ID, row_count, boosting.partition_rows
    )
    return materialize(
        _with_feature_vector(partitioned_df, features).select(
            _FEATURE_VECTOR_COLUMN, LABEL
        )
    )


def fit(rows: DataFrame, boosting: Boosting) -> GBTRegressionModel:
    """Fit squared-error trees on the output of `prepare_training_data`. MLlib has no L1 or L2 leaf regularization."""
    regressor = GBTRegressor(
        featuresCol=_FEATURE_VECTOR_COLUMN,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        # MLlib fits each tree to twice the residual, so halve the step size to get the configured learning rate.
        stepSize=boosting.learning_rate / 2,
        subsamplingRate=boosting.row_fraction,
        featureSubsetStrategy=str(float(boosting.column_fraction)),
        maxBins=boosting.bins,
        seed=boosting.seed,
    )
    if (
        rows.rdd.getNumPartitions() <= FEW_PARTITIONS
        or boosting.depth > binned_rows.MAX_DEPTH
    ):
        return regressor.fit(rows)
    return histogram_trees.fit(regressor, rows)


def train(
    labeled_df: DataFrame,
    cutoff: date,
    boosting: Boosting,
    features: Sequence[str] = FEATURES,
) -> ValueModel:
    """Train a model on customer features and the labels for ``cutoff``."""
    training_df = prepare_training_data(labeled_df, boosting, features)
    if training_df is None:
        raise ValueError(f"There is nobody to train on at {cutoff}")
    return ValueModel(fit(training_df, boosting), tuple(features), cutoff, boosting)
