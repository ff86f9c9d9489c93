"""Ranks all rows of a table by integer keys, with a distributed radix sort.

The keys are cut into digits of ``DIGIT_BITS``.  From the last digit to the
first, one counting-sort pass moves every row to its place by that digit and
leaves rows with equal digits in the order they had:

1. count the rows of each digit in each block of ``BLOCK_ROWS`` places,
2. sum these counts over smaller digits and earlier blocks, which gives the
   place of the first row of each digit of each block,
3. place the block's rows from there on.

A task never holds more than one block, whatever values the keys have.  Each
pass is written to the shared work folder, so a lost executor repeats at most
one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import stored

DIGIT_BITS = 16
BLOCK_BITS = 18
BLOCK_ROWS = 1 << BLOCK_BITS


def _first_places(rows: DataFrame) -> DataFrame:
    """``of_block, of_digit, first``: where each block's rows of a digit go."""
    counts = rows.groupBy("block", "digit").agg(F.count("*").alias("n"))
    # One row for each digit there is, at most 65,536.
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(digits, "digit").select(
        F.col("block").alias("of_block"), F.col("digit").alias("of_digit"), (F.col("before") + F.col("earlier")).alias("first")
    )


def _place_block(rows: pa.Table, firsts: pa.Table) -> pa.Table:
    """One block's rows with their new ``place``."""
    # Places inside a block are distinct, so each row has its own slot.
    slots = np.full(BLOCK_ROWS, -1, np.int64)
    slots[rows.column("place").to_numpy() & (BLOCK_ROWS - 1)] = np.arange(rows.num_rows)
    order = slots[slots >= 0]
    digits = rows.column("digit").to_numpy()[order].astype(np.uint16)
    by_digit = np.argsort(digits, kind="stable")  # a counting sort for 16 bits
    order, digits = order[by_digit], digits[by_digit]
    first = np.zeros(1 << DIGIT_BITS, np.int64)
    first[firsts.column("of_digit").to_numpy()] = firsts.column("first").to_numpy()
    place = np.empty(rows.num_rows, np.int64)
    place[order] = first[digits] + np.arange(len(digits)) - np.searchsorted(digits, digits)
    return rows.set_column(rows.schema.get_field_index("place"), "place", pa.array(place)).drop_columns(["block", "digit"])


def ranked(rows: DataFrame, keys: list[str], rank_column: str = "rank") -> DataFrame:
    """``rows`` with their rank from 1 on, in ascending order of ``keys``.

    The keys are integer columns without nulls, the first one deciding before
    the others.  Rows with equal keys have consecutive ranks, in no stated
    order.  An empty table stays empty.
    """
    schema = rows.withColumn("place", F.lit(0).cast("long")).schema
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix-pass")
    ends = rows.agg(*[f(key).alias(f"{name}_{key}") for key in keys for name, f in (("least", F.min), ("most", F.max))]).first()
    for key in reversed(keys):
        least, most = ends[f"least_{key}"], ends[f"most_{key}"]
        if least is None:
            break
        for shift in range(0, max(1, (most - least).bit_length()), DIGIT_BITS):
            digit = F.shiftrightunsigned(F.col(key).cast("long") - F.lit(least), shift).bitwiseAND((1 << DIGIT_BITS) - 1)
            blocks = rows.withColumn("block", F.shiftright("place", BLOCK_BITS)).withColumn("digit", digit.cast("int"))
            rows = stored(
                blocks.groupBy("block").cogroup(_first_places(blocks).groupBy("of_block")).applyInArrow(_place_block, schema), "radix-pass"
            )
    return rows.withColumn(rank_column, F.col("place") + 1).drop("place")
