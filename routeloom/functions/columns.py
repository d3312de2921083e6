"""Helpers shared by all column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true when all of the columns are non-null."""
    return reduce(and_, (to_column(col).isNotNull() for col in cols))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Hash the columns into a null-safe 128-bit surrogate key, without a shuffle."""
    return F.substring(F.base64(F.unhex(F.md5(F.to_json(F.struct(*cols))))), 1, 22)
