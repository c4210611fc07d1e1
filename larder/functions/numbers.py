"""Reading nutrient cells as doubles.

Nutrient cells arrive as doubles or as text. Text counts as a number when,
after trimming outer ASCII white space, it is a plain decimal number with an
optional sign and exponent (``12.5``, ``-3``, ``.5``, ``1e-3``). The text
``NaN`` in any case reads as NaN. Anything else (``n/a``, ``12,5``, ``<0.5``,
empty or blank text, ``Infinity``) is not a number and reads as null.

This replaces a plain cast, which under ANSI mode raises on dirty text and in
legacy mode accepts forms such as ``1d`` or ``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A decimal number with optional sign and exponent, allowing outer white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# The text NaN in any case, allowing outer white space.
NAN_PATTERN = r"^\s*(?i:nan)\s*\z"
# Either of the two: text that reads as a double.
DOUBLE_PATTERN = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*\z"


def reads_as_number(c: Column) -> Column:
    """True when text ``c`` is a decimal number after trimming; null for null."""
    return c.rlike(DECIMAL_PATTERN)


def nan_text(c: Column) -> Column:
    """True when text ``c`` is ``NaN`` in any case after trimming."""
    return c.rlike(NAN_PATTERN)


def text_to_double(c: Column) -> Column:
    """Double value of text ``c``: numbers parse, ``NaN`` is NaN, else null."""
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def numeric_value(c: Column, data_type: DataType) -> Column:
    """Double value of a nutrient column of the given type.

    Numeric columns are widened to double. Text columns go through
    :func:`text_to_double`. Any other type is not a number and gives null.
    """
    if isinstance(data_type, NumericType):
        return c.cast("double")
    if isinstance(data_type, StringType):
        return text_to_double(c)
    return F.lit(None).cast("double")
