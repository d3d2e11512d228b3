"""Containers for related input tables passed to operators."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class SalesTables(NamedTuple):
    """The order item, order and customer tables."""

    items: DataFrame
    orders: DataFrame
    customers: DataFrame


class ShopTables(NamedTuple):
    """The five source tables used to build customer features."""

    items: DataFrame
    orders: DataFrame
    customers: DataFrame
    payments: DataFrame
    reviews: DataFrame

    @property
    def sales(self) -> SalesTables:
        return SalesTables(self.items, self.orders, self.customers)
