"""Typing numbers that arrive as text.

Some extracts deliver every value as text. Each numeric column has a declared
scale: a scale of 0 means an integer (any fraction is dropped toward zero),
a positive scale a decimal. Any valid notation is accepted - a leading plus
sign, leading or trailing zeros, an exponent such as ``1E+3``. NULL stays
NULL and text that is not a number fails the job (ANSI casts). Columns without
a declared scale are left as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact intermediate type: 20 integer digits (any BIGINT) and 18 fraction digits.
_EXACT = T.DecimalType(38, 18)


def number_from_text(text: Column, scale: int, target: T.DataType) -> Column:
    """Numeric text as ``target``: truncated toward zero when ``scale`` is 0."""
    if scale == 0:
        return F.trim(text).cast(_EXACT).cast(target)
    return F.trim(text).cast(target)


def normalize_extract(df: DataFrame, scales: Mapping[str, int],
                      types: Mapping[str, T.DataType]) -> DataFrame:
    """Type every column with a declared scale; keep names and order."""
    return df.select(*[
        number_from_text(F.col(c), scales[c], types[c]).alias(c) if c in scales else F.col(c)
        for c in df.columns])


def scales_of(schema: T.StructType) -> dict[str, int]:
    """Declared scales of a schema's numeric columns (0 for integers)."""
    out = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            out[f.name] = f.dataType.scale
        elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out[f.name] = 0
    return out
