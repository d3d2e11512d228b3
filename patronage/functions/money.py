"""Helpers for summing money in whole cents, so totals do not depend on row order or partitioning.

Cents are stored as doubles, which are exact up to 90 trillion currency units, cannot overflow
and aggregate much faster than wide decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column) -> Column:
    return F.rint(amount.cast("double") * 100)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units, treating null as 0."""
    return F.coalesce(cents, F.lit(0.0)) / 100
