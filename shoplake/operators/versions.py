"""Record versions: exact copies, conflicting versions, the latest version
of each order, and the keyed upsert of newer versions into a state table.

Versions are ordered by ``updated_at`` with NULL oldest.  Rows equal in
``order_id`` and ``updated_at`` are identical copies, so the latest version
of an order is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = ["order_id", "customer_id", "ordered_at", "status", "total_amount", "updated_at"]


def version_order(col: str = "updated_at") -> Column:
    """A sortable version stamp: NULL ``updated_at`` ranks below all others."""
    return F.struct(F.col(col).isNotNull().alias("_has"), F.col(col).alias("_at"))


def duplicate_rows(orders: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more
    than one member, with ``copies`` the group size."""
    return orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def conflicting_versions(orders: DataFrame) -> DataFrame:
    """Order ids with two or more distinct rows: ``versions``, the distinct
    non-NULL ``statuses`` (ascending by code point) and the ``latest_status``."""
    distinct = orders.select(*ORDER_COLUMNS).distinct()
    grouped = distinct.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
        F.max(F.struct(version_order().alias("v"), F.col("status").alias("s"))).alias("_latest"),
    )
    return grouped.filter(F.col("versions") >= 2).select(
        "order_id", "versions", "statuses", F.col("_latest.s").alias("latest_status")
    )


def latest_versions(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: the version with the greatest ``updated_at``.

    A ``max`` over a struct led by the version stamp has a map-side step, so
    copies collapse before the shuffle.
    """
    others = [c for c in orders.columns if c != key]
    latest = orders.groupBy(key).agg(F.max(F.struct(version_order().alias("_v"), *others)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def version_periods(orders: DataFrame) -> DataFrame:
    """Every version of each order with the period in which it was current:
    from ``valid_from`` (NULL: since ever) up to but excluding ``valid_to``
    (NULL: still current).  Exact copies collapse.

    Copies follow each other in the order of versions, so the last one of each
    stays and one window over the order ids does all."""
    following = F.lead(version_order()).over(Window.partitionBy("order_id").orderBy(version_order()))
    return (
        orders.withColumn("_next", following)
        .filter(F.col("_next").isNull() | (F.col("_next") != version_order()))
        .select(
            "order_id",
            F.col("updated_at").alias("valid_from"),
            F.col("_next._at").alias("valid_to"),
            F.col("_next").isNull().alias("is_current"),
            "customer_id", "ordered_at", "status", "total_amount",
        )
    )
