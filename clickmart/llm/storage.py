"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.config import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, instead
    of computing ``df`` again, and values such as generated row numbers stay
    as they are.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text: Column) -> Column:
    """A hash that two rows share only if both their id and their text agree."""
    return F.md5(F.concat_ws("\x00", F.lit("row"), F.coalesce(doc_id.cast("string"), F.lit("")), text))
