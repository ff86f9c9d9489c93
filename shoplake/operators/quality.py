"""The transform chain: validate, clean, label, enrich and filter orders.

Each step is an independent ``DataFrame -> DataFrame`` function that adds or
replaces columns with native expressions and never triggers an action, so a
chain of steps compiles into one whole-stage-codegen projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import money
from shoplake.functions.dates import as_timestamp_ntz
from shoplake.functions.labels import size_label
from shoplake.operators.filters import country_filter
from shoplake.schema import (
    COMPLETED,
    HIGH_VALUE_THRESHOLD,
    INVALID,
    KNOWN_STATUSES,
    REQUIRED_COLUMNS,
    VALID,
)

# Reasons of the quarantine, in the order the rules are checked.
MISSING_CUSTOMER = "missing_customer"
UNKNOWN_STATUS = "unknown_status"
BAD_AMOUNT = "bad_amount"


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` naming the missing required columns, sorted.

    Extra columns are left in place; the input is returned unchanged.
    """
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def has_customer(df: DataFrame) -> Column:
    name = F.col("full_name")
    return F.col("customer_id").isNotNull() & name.isNotNull() & (name != F.lit(""))


def has_known_status(df: DataFrame) -> Column:
    return F.coalesce(F.col("status").isin(list(KNOWN_STATUSES)), F.lit(False))


def has_good_amount(df: DataFrame) -> Column:
    amount = money.present(df, "total_amount")
    return amount.isNotNull() & (amount >= F.lit(0))


def is_valid(df: DataFrame) -> Column:
    """All four rules hold; a NULL anywhere in a rule makes the row invalid."""
    return F.coalesce(has_customer(df) & has_known_status(df) & has_good_amount(df), F.lit(False))


def validate_orders(df: DataFrame) -> DataFrame:
    """Add ``validation_status``: ``OK`` when the customer id is present, the
    name is neither NULL nor empty (white space passes), the status is exactly
    a known one and the amount is present and not negative; else ``INVALID``.
    Drops nothing."""
    return df.withColumn("validation_status", F.when(is_valid(df), VALID).otherwise(INVALID))


def first_broken_rule(df: DataFrame) -> Column:
    """The first failing rule of a row, NULL when the row is valid."""
    return (
        F.when(~F.coalesce(has_customer(df), F.lit(False)), MISSING_CUSTOMER)
        .when(~has_known_status(df), UNKNOWN_STATUS)
        .when(~F.coalesce(has_good_amount(df), F.lit(False)), BAD_AMOUNT)
    )


def quarantine(df: DataFrame) -> DataFrame:
    """Rows failing validation, with ``reason`` the first rule they break."""
    return df.withColumn("reason", first_broken_rule(df)).filter(F.col("reason").isNotNull())


def clean_amounts(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) and negative amounts become 0, type kept."""
    return df.withColumn("total_amount", money.clean(df, "total_amount"))


def add_order_size_label(df: DataFrame) -> DataFrame:
    """``order_size_label``: XL at 1000 or more, L at 500, M at 100, else S.
    Missing amounts are S."""
    return df.withColumn("order_size_label", size_label(money.present(df, "total_amount")))


def processed_at_column(processed_at: dt.datetime | Column) -> Column:
    """A processing instant as a TIMESTAMP column.  A ``datetime`` must be
    time-zone aware; a Column (such as a stream's batch time) passes as is."""
    if isinstance(processed_at, Column):
        return processed_at.cast("timestamp")
    if processed_at.tzinfo is None:
        raise ValueError("processed_at must be time-zone aware (a UTC instant)")
    return F.lit(processed_at.astimezone(dt.timezone.utc)).cast("timestamp")


def enrich_orders(df: DataFrame, processed_at: dt.datetime | Column) -> DataFrame:
    """Add ``year``, ``month`` (NULL with the date), ``is_high_value``
    (amount strictly above 500, never NULL) and one ``processed_at`` instant
    for every row.  ``processed_at`` is fixed by the caller once per run."""
    stamp = processed_at_column(processed_at)
    ts = F.col("ordered_at")
    if dict(df.dtypes)["ordered_at"] == "string":
        df = df.withColumn("ordered_at", as_timestamp_ntz(ts))
    amount = money.present(df, "total_amount")
    return df.withColumns(
        {
            "year": F.year("ordered_at"),
            "month": F.month("ordered_at"),
            "is_high_value": F.coalesce(amount > F.lit(HIGH_VALUE_THRESHOLD), F.lit(False)),
            "processed_at": stamp,
        }
    )


def valid_completed_filter(df: DataFrame) -> DataFrame:
    """Rows tagged ``OK`` whose status is exactly ``completed``.

    Refuses input that has not been validated.
    """
    if "validation_status" not in df.columns:
        raise ValueError("validate_orders must run before valid_completed_filter")
    return df.filter((F.col("validation_status") == VALID) & (F.col("status") == COMPLETED))


def tag_orders(df: DataFrame, processed_at: dt.datetime, countries=None) -> DataFrame:
    """The chain in the export job's order, before the final filter:
    required-column check, optional country filter, validate, clean, label, enrich."""
    df = require_columns(df)
    df = country_filter(df, countries)
    return enrich_orders(add_order_size_label(clean_amounts(validate_orders(df))), processed_at)


def prepare_orders(df: DataFrame, processed_at: dt.datetime, countries=None) -> DataFrame:
    """:func:`tag_orders` followed by the valid-and-completed filter.

    The same conditions also go first, bare: an order without a named customer
    can't pass, so the join with the customers becomes an inner one, and the
    checks of id, status and amount reach the scan."""
    df = require_columns(df)
    passing = df.filter(has_customer(df) & (F.col("status") == COMPLETED) & has_good_amount(df))
    return valid_completed_filter(tag_orders(passing, processed_at, countries))
