"""Bit-pack score columns to reduce shuffle size.

Spark uses eight bytes per column in a shuffled row, but a score from 0 to 10 with two decimals needs only ten bits.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint, shiftleft, shiftright, when
from pyspark.sql.types import DecimalType, StructField

_PACKED = "_scores"
_BITS_PER_SCORE = 10
_MAX_CODE = (1 << _BITS_PER_SCORE) - 1


def _packable_fields(df: DataFrame, score_cols: Sequence[str]) -> list[StructField]:
    fields = [df.schema[name] for name in score_cols]
    decimal_fields = [
        field
        for field in fields
        if isinstance(field.dataType, DecimalType) and field.dataType.scale == 2
    ]
    return decimal_fields[: 63 // _BITS_PER_SCORE]


def pack_scores(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Losslessly bit-pack the scores into one column. Values that don't fit stay in their original columns."""
    packed, overflow_cols = lit(0), {}
    for index, field in enumerate(_packable_fields(df, score_cols)):
        code = rint(col(field.name).cast("double") * 100) + 1
        in_range = code.between(1, _MAX_CODE)
        packed += shiftleft(
            when(in_range, code.cast("bigint")).otherwise(0), index * _BITS_PER_SCORE
        )
        overflow_cols[field.name] = when(~in_range, col(field.name))
    return df.withColumns({_PACKED: packed, **overflow_cols})


def unpack_scores(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Restore the scores packed by `pack_scores` with the same `score_cols`."""
    restored_cols = {}
    for index, field in enumerate(_packable_fields(df, score_cols)):
        code = shiftright(_PACKED, index * _BITS_PER_SCORE).bitwiseAND(_MAX_CODE)
        score = (code - 1).cast("decimal(4,0)") * Decimal("0.01")
        restored_cols[field.name] = when(
            code > 0, score.cast(field.dataType)
        ).otherwise(col(field.name))
    return df.withColumns(restored_cols).drop(_PACKED)
