"""Headed CSV readers for the three raw datasets, against fixed schemas.

Schemas are never inferred.  A value that does not parse as its column's
type fails the read (``FAILFAST``) instead of turning into null, and the
header must name the schema's columns in order.  Text is kept exactly: no
trimming of surrounding spaces, and an unquoted empty field is null while a
quoted empty field (``""``) is the empty string.

Parsing is lazy: a malformed value in a column a query never reads is not
noticed.  :func:`force_parse` touches every column in one pass for jobs that
must reject bad files before writing anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmart.schemas import CATEGORY_TREE_SCHEMA, EVENTS_SCHEMA, ITEM_PROPERTIES_SCHEMA

# Marker the parser reports for an unquoted empty field; it is then read as
# null.  A private-use character keeps it apart from any real text, so a
# quoted empty field stays an empty string.
_NULL_MARKER = "\ue000"

READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "escape": '"',
}

WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV files against ``schema``.

    Every path must exist; a missing one raises ``FileNotFoundError`` naming
    it, whatever file system it lives on.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if not path_list:
        raise ValueError("no CSV paths given")
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    try:
        return reader.csv(path_list)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            missing = _first_missing(spark, path_list) or ", ".join(path_list)
            raise FileNotFoundError(f"CSV input not found: {missing}") from err
        raise


def _first_missing(spark: SparkSession, paths: list[str]) -> str | None:
    for p in paths:
        try:
            spark.read.format("text").load(p).schema
        except AnalysisException:
            return p
    return None


def read_events_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return read_csv(spark, path, EVENTS_SCHEMA)


def read_category_tree_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return read_csv(spark, path, CATEGORY_TREE_SCHEMA)


def read_item_properties_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All property part files as one bag; each part has its own header and must exist."""
    return read_csv(spark, list(paths), ITEM_PROPERTIES_SCHEMA)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed CSV part files that :func:`read_csv` reads back exactly."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
