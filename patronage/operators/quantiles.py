"""Exact quantiles and order statistics for groups of any size.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here a sketch
first brackets each target rank. Values outside the brackets are only counted and summed on the
map side, so about 1% of values are shuffled and sorted, and the result is still exact.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import join_summary
from patronage.operators.ordering import with_running_totals

SKETCH_ACCURACY = 1_000
# Brackets extend three times the sketch's rank error on either side of a target rank.
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY
# In smaller groups a bracket could miss the ranks adjacent to the target, so all values are kept.
_MIN_BRACKETED_ROWS = 5 * SKETCH_ACCURACY


def build_value_runs(
    df: DataFrame, column: str, quantiles: Iterable[float], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compress each group's sorted non-null values into runs, keeping exact values near ``quantiles``.

    A run covers the zero-based sorted positions ``start`` to ``stop - 1`` in a group of ``n``
    values. ``amount`` is the run's sum, and ``value`` is null if it contains different values.
    Query the runs with the aggregates `value_at`, `quantile` and `sum_top_n`. ``df`` is scanned twice,
    and rows with a null grouping key are dropped.
    """
    values = df.select(*group_by, F.col(column).cast("double").alias("value")).dropna()
    value = F.col("value")
    edge_quantiles = [
        min(1.0, max(0.0, q + sign * _BRACKET_MARGIN))
        for q in quantiles
        for sign in (-1, 1)
    ]
    sketch = values.groupBy(*group_by).agg(
        F.count("*").alias("size"),
        F.percentile_approx(value, edge_quantiles, SKETCH_ACCURACY).alias("edges"),
    )
    lower_edge_indices = range(0, len(edge_quantiles), 2)
    in_bracket = F.expr(
        " OR ".join(
            f"value BETWEEN edges[{i}] AND edges[{i + 1}]" for i in lower_edge_indices
        )
    )
    bucket_index = F.expr(
        " + ".join(f"int(value >= edges[{i}])" for i in lower_edge_indices)
    )
    exact_value = F.when(in_bracket | (F.col("size") < _MIN_BRACKETED_ROWS), value)
    runs = (
        join_summary(values, sketch, group_by)
        .groupBy(*group_by, bucket_index.alias("stretch"), exact_value.alias("kept"))
        .agg(
            F.min(value).alias("low"),
            F.count("*").alias("length"),
            F.sum(value).alias("amount"),
        )
    )
    return with_running_totals(
        runs, ["low"], {"stop": F.col("length")}, group_by
    ).select(
        *group_by,
        F.col("kept").alias("value"),
        "amount",
        (F.col("stop") - F.col("length")).alias("start"),
        "stop",
        F.col("stop_total").alias("n"),
    )


def value_at(position: Column) -> Column:
    """Aggregate `build_value_runs` output to the value at a zero-based position, which may depend on ``n``."""
    exact_value = F.coalesce(
        "value", F.raise_error("A wanted rank lies outside the sketched brackets")
    )
    return F.max(
        F.when((F.col("start") <= position) & (position < F.col("stop")), exact_value)
    )


def quantile(q: float) -> Column:
    """Aggregate `build_value_runs` output to the quantile linearly interpolated at position ``(n - 1) * q``."""
    # Decimal arithmetic keeps integer positions exact, so a quantile that falls on a data value equals it exactly.
    position = (F.col("n") - 1) * F.lit(Decimal(str(q)))
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + F.max(position % 1).cast("double") * (upper - lower)


def sum_top_n(count: Column) -> Column:
    """Aggregate `build_value_runs` output to the sum of exactly ``count`` largest values, regardless of ties."""
    start_position = F.col("n") - count
    full_runs_sum = F.sum(
        F.when(F.col("start") > start_position, F.col("amount")).otherwise(0.0)
    )
    boundary_count = F.max(
        F.when(F.col("start") <= start_position, F.col("stop") - start_position)
    )
    return full_runs_sum + boundary_count * value_at(start_position)


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, with one row per group that has values and one column per named quantile."""
    runs = build_value_runs(df, column, quantiles.values(), group_by)
    return runs.groupBy(*group_by).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass to within ``rank_error * n`` ranks, and include the count ``n``."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), round(2 / rank_error)
    )
    sketch = df.groupBy(*group_by).agg(
        F.count(column).alias("n"), estimates.alias("estimates")
    )
    return sketch.select(
        *group_by,
        "n",
        *[F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)],
    )
