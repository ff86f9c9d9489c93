"""Row filters: lookback, country list and completed status."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import lookback_cutoff, ntz_literal
from shoplake.schema import COMPLETED


def lookback_filter(
    orders: DataFrame,
    as_of: dt.date,
    days_back: int,
    whole_months: bool = False,
    column: str = "ordered_at",
) -> DataFrame:
    """Keep orders at or after midnight of ``as_of`` minus ``days_back`` days.

    There is no upper bound, so future-dated orders stay; NULL dates drop.
    The cutoff is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    cutoff = lookback_cutoff(as_of, days_back, whole_months)
    return orders.filter(F.col(column) >= ntz_literal(cutoff))


def country_match(countries: Sequence[str | None] | None) -> Column:
    """True where ``country`` equals a listed value exactly, never NULL.

    ``None`` and an empty list mean no filter (always true).  NULL countries
    never match, and a NULL element of the list matches nothing.
    """
    if not countries:
        return F.lit(True)
    values = [c for c in countries if c is not None]
    if not values:
        return F.lit(False)
    return F.coalesce(F.col("country").isin(values), F.lit(False))


def country_filter(df: DataFrame, countries: Sequence[str | None] | None) -> DataFrame:
    """Keep rows whose ``country`` equals a listed value exactly, case and
    spaces counting; ``None`` or ``[]`` keeps every row."""
    if not countries:
        return df
    return df.filter(country_match(countries))


def completed_filter(orders: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly ``completed`` (case and spaces count)."""
    return orders.filter(F.col("status") == F.lit(COMPLETED))
