"""Money expressions: missing amounts, cleaning and exact half-away rounding.

Amounts are ``DECIMAL(12,2)`` in the shop tables; ``DOUBLE`` amounts are also
accepted, in which case NaN counts as missing, exactly like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(38, 0)
MONEY_SUM = T.DecimalType(22, 2)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The amount with NaN mapped to NULL, so every rule sees one "missing".

    Spark orders NaN above every number and keeps it through ``sum`` and
    ``coalesce``; mapping it to NULL once keeps the rules simple.  Decimal
    amounts cannot hold NaN and are returned untouched (no cast to double).
    """
    c = F.col(name)
    if is_floating(df, name):
        return F.when(F.isnan(c), F.lit(None).cast(df.schema[name].dataType)).otherwise(c)
    return c


def is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def whole_units(amount: Column, scale: int = 2) -> Column:
    """A decimal amount of ``scale`` places as a whole number of its units."""
    return (amount * F.lit(10**scale)).cast(WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative whole numbers (b > 0).

    The remainder is taken first, so the division that follows is exact and
    no decimal rounding can move the result across an integer.
    """
    return ((a - a % b) / b).cast(WHOLE)


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly.

    Both arguments are whole numbers (decimal scale 0).  Returns the result as
    a whole number of ``10**-places`` units, NULL when the denominator is NULL
    or 0.  Integer arithmetic throughout: 500.0049999 stays 500.00 and an
    exact tie such as 0.125 goes to 0.13.
    """
    n = (numerator.cast(WHOLE) * F.lit(10**places)).cast(WHOLE)
    d = denominator.cast(WHOLE)
    twice_d = (F.lit(2) * F.abs(d)).cast(WHOLE)
    q = _floor_div((F.lit(2) * F.abs(n) + F.abs(d)).cast(WHOLE), twice_d)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(WHOLE)).otherwise(signed)


def exact_average(total: Column, count: Column, places: int = 2) -> Column:
    """Average of amounts with 2 places, rounded half away from zero exactly.

    ``total`` is the decimal sum of the non-missing amounts and ``count`` the
    number of them; the result is ``DECIMAL(22,2)`` and NULL when count is 0.
    """
    units = round_ratio(whole_units(total), count.cast(WHOLE) * F.lit(10**2), places)
    return (units.cast(T.DecimalType(30, 0)) / F.lit(10**places)).cast(MONEY_SUM)


def growth_pct(current: Column, previous: Column, places: int = 1) -> Column:
    """``(current - previous) / previous * 100`` rounded half away from zero.

    Exact for decimal revenues; NULL when ``previous`` is NULL or 0 or when
    ``current`` is NULL.  Returned as DOUBLE.
    """
    diff = whole_units(current) - whole_units(previous)
    units = round_ratio(diff * F.lit(100), whole_units(previous), places)
    return F.when(current.isNull(), F.lit(None)).otherwise(units.cast("double") / F.lit(float(10**places)))


def clean(df: DataFrame, name: str) -> Column:
    """Missing or negative amounts become 0, keeping the column's type."""
    dtype = df.schema[name].dataType
    amount = present(df, name)
    return F.when(amount.isNull() | (amount < 0), F.lit(0).cast(dtype)).otherwise(amount)
