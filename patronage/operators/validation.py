"""Validation that inputs have the columns required by downstream stages."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

REQUIRED_COLUMNS = {
    "shop_orders": ("order_id", "customer_id", "order_purchase_timestamp"),
    "shop_customers": ("customer_id", "customer_unique_id"),
    "order_items": ("order_id", "price"),
    "order_payments": (
        "order_id",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": ("order_id", "review_score"),
}

# Stage tables use a shorter name for the purchase timestamp column.
_COLUMN_ALIASES = {"purchase_ts": "order_purchase_timestamp"}


class MissingColumnsError(ValueError):
    """Raised when required columns are missing. Lists all missing columns for each input."""

    def __init__(self, missing: Mapping[str, Iterable[str]]) -> None:
        self.missing = {name: list(columns) for name, columns in missing.items()}
        details = "; ".join(
            f"{name} lacks {', '.join(columns)}"
            for name, columns in self.missing.items()
        )
        super().__init__(f"Missing required columns: {details}")


def require_columns(
    df: DataFrame, columns: Iterable[str], name: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise `MissingColumnsError` listing all missing columns."""
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnsError({name: missing})
    return df


def validate_required_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise a single `MissingColumnsError` if any of the tables is missing a required column."""
    missing_by_table = {}
    for name, table in tables.items():
        present = {_COLUMN_ALIASES.get(column, column) for column in table.columns}
        if missing := [
            column for column in REQUIRED_COLUMNS.get(name, ()) if column not in present
        ]:
            missing_by_table[name] = missing
    if missing_by_table:
        raise MissingColumnsError(missing_by_table)
