"""Small hand-made tables for unit tests (names and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from shoplake.schema import CUSTOMERS_SCHEMA, ORDERS_SCHEMA

JOINED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
    ]
)

PROCESSED_AT = dt.datetime(2027, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def d(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def sample_rows():
    """One joined order for each outcome of validation, over three months:
    three valid ones, of which one was refunded, then one without a name, one
    with a negative amount and one with an unknown status."""
    return [
        (21, 501, "Ida Moss", "SE", dt.datetime(2025, 2, 3, 8, 15), "completed", d(640)),
        (22, 502, "Joel Katz", "AT", dt.datetime(2025, 2, 17), "completed", d(99.5)),
        (23, 503, "Lu Wen", "SE", dt.datetime(2025, 3, 9), "refunded", d(1000)),
        (24, 504, "", "AT", dt.datetime(2025, 3, 30), "completed", d(210)),
        (25, 505, "Mara Olsen", "NO", dt.datetime(2025, 4, 22), "completed", d(-7.25)),
        (26, 506, "Nils Berg", "NO", dt.datetime(2025, 4, 23), "shipped", d(450)),
    ]


def joined(spark, rows=None):
    return spark.createDataFrame(sample_rows() if rows is None else rows, JOINED_SCHEMA)


def orders(spark, rows):
    """Order rows: (order_id, customer_id, ordered_at, status, amount, updated_at)."""
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def customers(spark, rows):
    """Customer rows: (customer_id, full_name, country, created_at)."""
    return spark.createDataFrame(rows, CUSTOMERS_SCHEMA)


def write_tables(spark, folder: str, order_rows, customer_rows) -> str:
    orders(spark, order_rows).write.parquet(f"{folder}/shop_orders.parquet")
    customers(spark, customer_rows).write.parquet(f"{folder}/shop_customers.parquet")
    return folder
