"""Key sets encoded as 64-bit bitmap words, so adjacent keys, such as an order's lines, are shuffled as one row.

Keys are not hashed, so the encoding is exact. An isolated key occupies its own word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
)
from pyspark.sql.types import IntegralType, StructType

BIT_MASK_COLUMN = "_bit"


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the low six bits of `value`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def keys_to_bitmap_words(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Encode `key` as a word index plus a bit mask in `BIT_MASK_COLUMN`. Nulls are preserved.

    Keys share words only if the last key column is an integer.
    """
    last_col = key[-1]
    if not isinstance(df.schema[last_col].dataType, IntegralType):
        return df.withColumn(BIT_MASK_COLUMN, bit_mask(lit(0)))
    return df.withColumns(
        {
            last_col: shiftright(last_col, 6),
            BIT_MASK_COLUMN: bit_mask(coalesce(last_col, lit(0))),
        }
    )


def bitmap_words_to_keys(
    words: DataFrame, bitmap: Column, key_schema: StructType
) -> DataFrame:
    """Decode the set bits of each word's `bitmap` back into keys."""
    *leading_cols, last_col = key_schema.fieldNames()
    nonzero_words = words.where(bitmap != 0)
    if not isinstance(key_schema[last_col].dataType, IntegralType):
        return nonzero_words.select(*leading_cols, last_col)
    bit_positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: bit_get(bitmap, position) == 1
    )
    key_value = (shiftleft(last_col, 6) + col("_place")).cast(
        key_schema[last_col].dataType
    )
    return nonzero_words.withColumn("_place", explode(bit_positions)).select(
        *leading_cols, key_value.alias(last_col)
    )
