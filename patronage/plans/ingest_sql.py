"""Expected results of the `ingest` jobs as DuckDB SQL queries."""

from patronage.sources.schemas import SOURCE_COLUMNS

_DECLARED_HEADERS = ", ".join(
    str((source, ",".join(columns), len(columns)))
    for source, columns in SOURCE_COLUMNS.items()
)

_FILES = """
SELECT source_name, file_name, count(*) FILTER (record_no <> 0) AS data_records,
       regexp_replace(coalesce(max(record_text) FILTER (record_no = 0), ''), '^' || chr(65279), '') AS header
FROM csv_records GROUP BY ALL
"""

_FIELDS = """[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all({0} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""

_SPLIT_RECORDS = f"""
WITH split AS (SELECT *, {_FIELDS.format("record_text")} AS fields FROM csv_records WHERE record_no <> 0)
SELECT record_id, source_name, fields, header = declared_header AND len(fields) = width AS loads
FROM split
JOIN ({_FILES}) USING (source_name, file_name)
JOIN (VALUES {_DECLARED_HEADERS}) declared(source_name, declared_header, width) USING (source_name)
"""

_CAST_TEMPLATES = {
    "string": "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {0} END",
    "bigint": "CASE WHEN regexp_full_match({0}, '[-+]?[0-9]+') THEN try_cast({0} AS BIGINT) END",
    "double": "CASE WHEN regexp_full_match({0}, '[-+.eE0-9]+') THEN try_cast({0} AS DOUBLE) END",
    "timestamp": "CASE WHEN strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0}"
    " THEN try_cast({0} || '+00' AS TIMESTAMPTZ) END",
}


def loaded_rows(source: str) -> str:
    """Build the query for a source's typed rows, including ``record_id``."""
    columns = enumerate(SOURCE_COLUMNS[source].items(), start=1)
    casts = ", ".join(
        f"{_CAST_TEMPLATES[dtype].format(f'fields[{position}]')} AS {name}"
        for position, (name, dtype) in columns
    )
    return f"SELECT record_id, {casts} FROM ({_SPLIT_RECORDS}) WHERE loads AND source_name = '{source}'"


LOADED_ORDERS = f"SELECT * EXCLUDE (record_id) FROM ({loaded_rows('shop_orders')})"
LOADED_REVIEWS = f"SELECT * EXCLUDE (record_id) FROM ({loaded_rows('order_reviews')})"

LOAD_REPORT = f"""
WITH file_counts AS (
    SELECT source_name, count(*) AS files, count(*) FILTER (header <> declared_header) AS refused_files
    FROM ({_FILES}) JOIN (VALUES {_DECLARED_HEADERS}) declared(source_name, declared_header, width) USING (source_name)
    GROUP BY ALL
), record_counts AS (
    SELECT source_name, count(*) FILTER (loads) AS loaded, count(*) FILTER (NOT loads) AS quarantined
    FROM ({_SPLIT_RECORDS}) GROUP BY ALL
), times AS (
    SELECT 'shop_orders' AS source_name,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS instant
    FROM ({LOADED_ORDERS})
    UNION ALL
    SELECT 'order_reviews', unnest([review_creation_date, review_answer_timestamp]) FROM ({LOADED_REVIEWS})
)
SELECT source_name, files, refused_files, coalesce(loaded, 0) AS loaded_rows,
       coalesce(quarantined, 0) AS quarantined_rows, coalesce(missing, 0) AS null_timestamps
FROM file_counts
LEFT JOIN record_counts USING (source_name)
LEFT JOIN (SELECT source_name, count(*) - count(instant) AS missing FROM times GROUP BY ALL) USING (source_name)
"""

MISSING_COLUMNS = f"""
WITH required(source_name, names) AS (VALUES
    ('shop_orders', ['order_id', 'customer_id', 'order_purchase_timestamp']),
    ('shop_customers', ['customer_id', 'customer_unique_id']),
    ('order_items', ['order_id', 'price']),
    ('order_payments', ['order_id', 'payment_type', 'payment_installments', 'payment_value']),
    ('order_reviews', ['order_id', 'review_score'])
)
SELECT source_name, file_name,
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains(present, name)], ','), '')
           AS missing_columns,
       missing_columns = '' AS passed, data_records
FROM (SELECT *, string_split(header, ',') AS present FROM ({_FILES})) LEFT JOIN required USING (source_name)
"""


def build_latest_records_query(source: str, key: str) -> str:
    """Build the query for a source's latest record (highest ``record_id``) per non-null key."""
    return f"""
    SELECT * EXCLUDE (record_id) FROM ({loaded_rows(source)}) WHERE {key} IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY {key})
    """


MERGED_ORDERS = f"""
WITH changed AS (({build_latest_records_query("shop_orders", "order_id")}) EXCEPT SELECT * FROM shop_orders)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated' ELSE 'inserted' END AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shop_orders ANTI JOIN changed USING (order_id)
"""

QUALITY_CHECKS = """
SELECT 'order_without_person' AS check_name, count(*) AS checked_rows,
       count(*) - count(customer_unique_id) AS failed_rows
FROM shop_orders LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) USING (customer_id)
UNION ALL SELECT 'order_without_time', count(*), count(*) - count(order_purchase_timestamp) FROM shop_orders
UNION ALL SELECT 'order_without_items', count(*),
                 count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_items)) FROM shop_orders
UNION ALL SELECT 'order_without_payment', count(*),
                 count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_payments)) FROM shop_orders
UNION ALL SELECT 'item_without_order', count(*),
                 count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_items
UNION ALL SELECT 'item_without_gross', count(*), count(*) - count(price + freight_value) FROM order_items
UNION ALL SELECT 'item_repeated', count(*), count(*) - count(DISTINCT order_items) FROM order_items
UNION ALL SELECT 'payment_without_order', count(*),
                 count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_payments
UNION ALL SELECT 'payment_repeated', count(*), count(*) - count(DISTINCT order_payments) FROM order_payments
UNION ALL SELECT 'review_without_order', count(*),
                 count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_reviews
UNION ALL SELECT 'review_without_score', count(*), count(*) - count(review_score) FROM order_reviews
UNION ALL SELECT 'review_repeated', count(*), count(*) - count(DISTINCT order_reviews) FROM order_reviews
UNION ALL SELECT 'customer_repeated', count(*), count(*) - count(DISTINCT shop_customers) FROM shop_customers
"""

_TIMESTAMP_COLUMNS = ", ".join(
    f"'{source}.{name}'"
    for source in ("shop_orders", "order_reviews")
    for name, dtype in SOURCE_COLUMNS[source].items()
    if dtype == "timestamp"
)
_CAST_EXPRESSIONS = ", ".join(
    f"{template.format('value')} AS as_{dtype}"
    for dtype, template in _CAST_TEMPLATES.items()
)

INFERRED_COLUMNS = f"""
WITH headed AS (
    SELECT *, {_FIELDS.format("header")} AS names FROM ({_FILES})
    SEMI JOIN (FROM csv_records WHERE record_no = 0) USING (source_name, file_name)
), cells AS (
    SELECT source_name, header, len(fields) = len(names) AS loads, fields,
           unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
    FROM headed LEFT JOIN (SELECT *, {_FIELDS.format("record_text")} AS fields FROM csv_records WHERE record_no <> 0)
    USING (source_name, file_name)
), readings AS (SELECT *, {_CAST_EXPRESSIONS} FROM (SELECT *, CASE WHEN loads THEN fields[column_no] END AS value FROM cells))
SELECT source_name, header, column_no, column_name,
       CASE WHEN source_name || '.' || column_name IN ({_TIMESTAMP_COLUMNS}) THEN 'timestamp'
            WHEN count(as_string) = 0 THEN 'string' WHEN count(as_bigint) = count(as_string) THEN 'bigint'
            WHEN count(as_double) = count(as_string) THEN 'double' ELSE 'string' END AS column_type,
       count(*) FILTER (loads) AS loaded_rows, count(*) FILTER (NOT loads) AS quarantined_rows,
       loaded_rows - if(column_type = 'timestamp', count(as_timestamp), count(as_string)) AS null_values,
       CASE WHEN column_type IN ('bigint', 'double') THEN sum(as_double) END AS total
FROM readings GROUP BY source_name, header, column_no, column_name
"""
