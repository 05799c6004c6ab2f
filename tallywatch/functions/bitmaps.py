"""Exact sets of integer ids, stored as rows of 64-bit bitmaps.

To count distinct ids, group by the word index, ``bit_or`` the bits and ``bit_count`` the result.
Adding an id is idempotent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word(id_col: Column) -> Column:
    return F.shiftright(id_col, 6)


def bitmap_bit(id_col: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_col.bitwiseAND(63).cast("int")
    )
