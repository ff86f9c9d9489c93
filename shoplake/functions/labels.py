"""Order size labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schema import SIZE_THRESHOLDS, SMALLEST_SIZE_LABEL


def size_label(amount: Column) -> Column:
    """First matching label from the largest bound down; missing amounts are
    the smallest label because no comparison holds for them."""
    expr = None
    for label, bound in SIZE_THRESHOLDS:
        cond = F.coalesce(amount >= F.lit(bound), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SMALLEST_SIZE_LABEL)
