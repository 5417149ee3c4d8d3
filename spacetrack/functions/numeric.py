"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_rounded(value: Column, places: int = 4) -> Column:
    """Round to ``places`` decimals, then truncate toward zero to a long.

    Rounding first keeps a value such as 20999.9999999, the double-precision
    image of 21000, from truncating to 20999.
    """
    return F.round(value, places).cast("long")


def plain_integer_text(value: Column) -> Column:
    """Base-10 text of an integer, minus sign when negative, empty for NULL."""
    return F.coalesce(value.cast("string"), F.lit(""))
