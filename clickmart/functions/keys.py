"""Hashed surrogate keys.

A key is the lowercase hex MD5 of the field values rendered as text and
joined with ``-``.  A null field is written as a fixed marker (or as the
empty string in the older convention), so ``(a, null)`` and ``(a, '')`` can
still be told apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text written in place of a null field when building a key.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key_column(columns: Sequence[Column | str], nulls_as_empty: bool = False) -> Column:
    """MD5 key over the given columns; see the module docstring."""
    if not columns:
        raise ValueError("surrogate_key needs at least one column")
    marker = F.lit("" if nulls_as_empty else NULL_KEY_MARKER)
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), marker)
        for c in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key(
    df: DataFrame, columns: Sequence[str], out: str, nulls_as_empty: bool = False
) -> DataFrame:
    """Add a surrogate key column ``out`` built from ``columns``."""
    return df.withColumn(out, surrogate_key_column(columns, nulls_as_empty))
