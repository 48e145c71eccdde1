"""Read sharded catalog tables as one table.

Tables whose names match a SQL ``LIKE`` pattern (case-insensitive, ``%`` for
any text, ``_`` for one character) are found through the catalog and
stacked by column name with a source column naming each table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.reshape import union_relations


def _like_to_regex(pattern: str) -> re.Pattern:
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return re.compile("^" + "".join(parts) + "$", re.IGNORECASE)


def tables_by_pattern(
    spark: SparkSession, table_pattern: str, schema_pattern: str | None = None, exclude: str = ""
) -> list[str]:
    """Qualified names of catalog tables and views matching the patterns, sorted.

    ``schema_pattern`` restricts the namespaces searched (default: the
    current one, plus session-local temporary views); ``exclude`` is another
    LIKE pattern removing matches.
    """
    table_re = _like_to_regex(table_pattern)
    exclude_re = _like_to_regex(exclude) if exclude else None
    if schema_pattern is None:
        namespaces = [None]
    else:
        schema_re = _like_to_regex(schema_pattern)
        namespaces = [d.name for d in spark.catalog.listDatabases() if schema_re.match(d.name)]
    found = set()
    for ns in namespaces:
        for t in spark.catalog.listTables(ns) if ns else spark.catalog.listTables():
            if table_re.match(t.name) and not (exclude_re and exclude_re.match(t.name)):
                qualified = t.name if (t.isTemporary or not t.namespace) else f"{'.'.join(t.namespace)}.{t.name}"
                found.add(qualified)
    return sorted(found)


def union_by_pattern(
    spark: SparkSession,
    table_pattern: str,
    schema_pattern: str | None = None,
    exclude: str = "",
    source_column_name: str = "_source_relation",
) -> DataFrame:
    """All matching tables stacked by column name; the source column holds the
    lower-cased table name."""
    names = tables_by_pattern(spark, table_pattern, schema_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    relations = [(n.split(".")[-1].lower(), spark.table(n)) for n in names]
    return union_relations(relations, source_column_name=source_column_name)
