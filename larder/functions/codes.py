"""Product barcodes.

Codes are compared after trimming outer white space. A code is missing when
it is null, empty or white space only; it is a barcode when the trimmed text
is made of the ASCII digits 0-9 only. Leading zeros are significant, so codes
always stay text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_SPACE = r"^\s+|\s+\z"


def trimmed_code(c: Column) -> Column:
    """``c`` without outer white space; null stays null."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def code_status(c: Column) -> Column:
    """'null', 'blank', 'not_digits' or 'valid' for a raw code column."""
    t = trimmed_code(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(t == "", F.lit("blank"))
        .when(~t.rlike(r"^[0-9]+\z"), F.lit("not_digits"))
        .otherwise(F.lit("valid"))
    )
