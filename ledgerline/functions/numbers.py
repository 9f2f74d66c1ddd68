"""Lenient reading of numbers that arrive as JSON numbers or numeric text.

Order messages carry counts and prices as JSON numbers (``3``, ``2.0``,
``12.9``) or as text (``"3"``).  A JSON value parsed into a string column
keeps its text either way, so one decimal cast reads both forms; fractions are
then truncated toward zero as an integer read of such a field does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any 64-bit integer plus the fraction digits to truncate; with
# fewer digits a value such as 12.9999999 would be rounded up first.
LENIENT_DECIMAL = "DECIMAL(38,18)"


#: A number as text, however large.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_decimal(text: Column) -> Column:
    """The decimal value of ``text`` (a JSON number or numeric text), else NULL."""
    return F.trim(text).try_cast(LENIENT_DECIMAL)


def is_bad_number(text: Column) -> Column:
    """True when a value is present but is neither a number nor numeric text."""
    return text.isNotNull() & ~text.rlike(_NUMBER)


def truncated_long(text: Column) -> Column:
    """Whole number truncated toward zero; absent or null gives 0, and a number
    that 64 bits can't hold gives NULL."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(lenient_decimal(text).try_cast("bigint"))
