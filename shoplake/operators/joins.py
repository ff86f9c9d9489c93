"""The joins between orders and customers.

Neither join forces a broadcast: the customer table grows with the shop.
Catalyst broadcasts it when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans from measured
shuffle sizes; otherwise a sort-merge join runs, and AQE's skew handling
splits the hot partition of a guest account holding a large share of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.filters import completed_filter
from shoplake.schema import EXTRACT_COLUMNS
from shoplake.workspace import materialize


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its customer's name and country (left join).

    Orders whose ``customer_id`` is NULL or unknown keep NULL attributes, so
    the row count equals that of ``orders``.  Output: the seven extract columns.
    """
    attrs = customers.select("customer_id", "full_name", "country")
    return orders.join(attrs, on="customer_id", how="left").select(*EXTRACT_COLUMNS)


def customers_with_completed_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers paired with each of their completed orders (inner join).

    Orders with NULL or unknown ``customer_id`` and customers without
    completed orders give no row; repeated order rows stay repeated.
    """
    completed = completed_filter(orders).select("customer_id", "order_id", "ordered_at", "total_amount")
    attrs = customers.select("customer_id", "full_name", "country")
    return attrs.join(completed, on="customer_id", how="inner").select(
        "customer_id", "full_name", "country", "order_id", "ordered_at", "total_amount"
    )


def known_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose ``customer_id`` exists in the customer table (semi join)."""
    return orders.join(customers.select("customer_id"), on="customer_id", how="left_semi")


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders naming a customer id that the customer table lacks (anti join).

    NULL ids are not orphans.
    """
    named = orders.filter(F.col("customer_id").isNotNull())
    return named.join(customers.select("customer_id"), on="customer_id", how="left_anti")


# Largest estimated size of a side broadcast by :func:`checked_broadcast`.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (for a Parquet scan: the bytes of
    the files holding the selected columns, after pruning)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def checked_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is at most
    ``max_bytes``; otherwise ``df`` unchanged, so the join shuffles.

    Streaming micro-batches run without adaptive execution, so nothing would
    split a hot key of a shuffled stream-static join; broadcasting a checked
    static side avoids shuffling the stream at all.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def heavy_customer_ids(orders: DataFrame, share: float = 0.01) -> list[int]:
    """Customer ids holding at least ``share`` of the order rows.

    Exact counts from a partially aggregated ``groupBy``, computed once; at most
    ``1 / share`` ids qualify, so the list collected to the driver is bounded.
    """
    named = orders.filter(F.col("customer_id").isNotNull())
    counts = materialize(named.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r["customer_id"] for r in counts.filter(F.col("n") >= F.lit(share * total)).collect()]


def hot_ids_for_stream(history: DataFrame, customers: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> list[int]:
    """The ids that :func:`stream_orders_with_customers` should split off.  The
    order ``history`` is counted only if the customer table is too large to be
    broadcast; below that size no order is shuffled and none is split off."""
    attrs = customers.select("customer_id", "full_name", "country")
    return [] if estimated_bytes(attrs) <= max_bytes else heavy_customer_ids(history)


def stream_orders_with_customers(
    orders: DataFrame,
    customers: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    hot_ids: list[int] | None = None,
) -> DataFrame:
    """:func:`orders_with_customers` for a stream of orders against a static
    customer table.

    The customer table is broadcast when its estimated size passes the check.
    Otherwise the join shuffles, and since micro-batches run without adaptive
    skew handling, the orders of ``hot_ids`` (for example from
    :func:`hot_ids_for_stream` over the order history) are split off and
    joined with a broadcast of just those customers, a side bounded by the
    length of the list; the other orders take the shuffled join.
    """
    attrs = customers.select("customer_id", "full_name", "country")
    if estimated_bytes(attrs) <= max_bytes:
        return orders.join(F.broadcast(attrs), on="customer_id", how="left").select(*EXTRACT_COLUMNS)
    if not hot_ids:
        return orders.join(attrs, on="customer_id", how="left").select(*EXTRACT_COLUMNS)
    is_hot = F.coalesce(F.col("customer_id").isin(hot_ids), F.lit(False))
    hot = orders.filter(is_hot).join(F.broadcast(attrs.filter(F.col("customer_id").isin(hot_ids))), "customer_id", "left")
    cold = orders.filter(~is_hot).join(attrs, "customer_id", "left")
    return hot.select(*EXTRACT_COLUMNS).unionByName(cold.select(*EXTRACT_COLUMNS))
