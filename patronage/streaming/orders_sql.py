"""DuckDB SQL for the expected contents of the streaming line-item table once all rows have arrived."""

from patronage.plans.features_sql import LINE_ITEMS

JOINED_LINES = f"SELECT order_id, order_item_id, customer_id, purchase_ts, gross_item_value FROM ({LINE_ITEMS})"
