"""Text checks on customer master data."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# White space for the name checks: space, tab, line feed, carriage return.
WHITE_SPACE = " \t\n\r"
_WS_CLASS = "[ \\t\\n\\r]"


def is_blank(name: Column) -> Column:
    """Non-empty and made of white space only."""
    return (F.length(name) > 0) & name.rlike(f"^{_WS_CLASS}+\\z")


def is_padded(name: Column) -> Column:
    """Not blank, but starts or ends with white space."""
    return ~is_blank(name) & name.rlike(f"^{_WS_CLASS}|{_WS_CLASS}\\z")


def has_double_space(name: Column) -> Column:
    return F.instr(name, "  ") > 0


def _nfc_flags(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))


_IS_NFC = None


def _is_nfc(name: Column) -> Column:
    global _IS_NFC
    if _IS_NFC is None:
        _IS_NFC = pandas_udf(_nfc_flags, "boolean")
    return _IS_NFC(name)


def is_not_nfc(name: Column) -> Column:
    """Differs from its Unicode NFC form.

    Spark has no Unicode normalisation function, so the check is a vectorised
    (Arrow-batched) pandas UDF, which Spark evaluates on every name.
    """
    return F.coalesce(~_is_nfc(name), F.lit(False))


def is_two_letter_code(value: Column) -> Column:
    """Exactly two ASCII upper-case letters."""
    return value.rlike(r"^[A-Z]{2}\z")
