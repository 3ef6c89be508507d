"""Typing of cell text as a workbook converter writes it.

Integers may arrive as ``185.0``; stray values such as ``abc``, ``n/a``,
``-`` or ``1,204`` and empty cells become null.  Parsing never raises, so one
bad cell cannot fail a load of millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType, StringType, TimestampNTZType

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def integer_from_text(col: Column, kind: DataType = IntegerType()) -> Column:
    """Decimal text -> integer, rounding halves away from zero; anything else -> null."""
    whole = col.try_cast("decimal(38,0)")
    return F.when(col.rlike(DECIMAL_TEXT), whole.try_cast(kind.simpleString()))


def double_from_text(col: Column) -> Column:
    """Decimal text (optionally with an exponent, as Spark writes large doubles) -> double; else null."""
    return F.when(col.rlike(DOUBLE_TEXT), col.try_cast("double"))


def date_from_text(col: Column) -> Column:
    """``yyyy-MM-dd`` text -> date; anything else (including impossible dates) -> null."""
    return F.when(col.rlike(DATE_TEXT), col.try_cast("date"))


def timestamp_from_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text -> zone-less timestamp; anything else -> null."""
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def typed_from_text(col: Column, kind: DataType) -> Column:
    """Type one cell by the target column's type; strings are kept exactly."""
    if isinstance(kind, (IntegerType, LongType)):
        return integer_from_text(col, kind)
    if isinstance(kind, DoubleType):
        return double_from_text(col)
    if isinstance(kind, DateType):
        return date_from_text(col)
    if isinstance(kind, TimestampNTZType):
        return timestamp_from_text(col)
    if isinstance(kind, StringType):
        return col
    raise TypeError(f"no text parser for {kind}")
