"""Declared table schemas and the business constants of the order model."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SHIPPING_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("ship_country", T.StringType())])

EXPORT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("dry_run", T.BooleanType()),
        T.StructField("env", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "shop_customers": CUSTOMERS_SCHEMA,
    "order_shipping": SHIPPING_SCHEMA,
    "export_runs": EXPORT_RUNS_SCHEMA,
}

# Columns of an extracted order row, in output order.
EXTRACT_COLUMNS = [
    "order_id",
    "customer_id",
    "full_name",
    "country",
    "ordered_at",
    "status",
    "total_amount",
]

# The transform chain demands these names; extra columns pass through.
REQUIRED_COLUMNS = frozenset(EXTRACT_COLUMNS)

# Columns of a prepared (validated, cleaned, labelled, enriched) order row.
PREPARED_COLUMNS = EXTRACT_COLUMNS + [
    "validation_status",
    "order_size_label",
    "year",
    "month",
    "is_high_value",
    "processed_at",
]

# Status values the job accepts, matched exactly (case and spaces count).
KNOWN_STATUSES = ("completed", "pending", "cancelled", "refunded")

COMPLETED = "completed"
VALID = "OK"
INVALID = "INVALID"

# Size labels and their lower bounds, checked from the largest down; below
# the last bound an order is "S".
SIZE_THRESHOLDS = (("XL", 1000), ("L", 500), ("M", 100))
SMALLEST_SIZE_LABEL = "S"

# An order is high-value strictly above this amount.
HIGH_VALUE_THRESHOLD = 500

# VIP rule of the customer reports: strictly more orders than this ...
VIP_MIN_ORDERS = 2
# ... and a rounded average order value strictly above this.
VIP_MIN_AVG_VALUE = 500
