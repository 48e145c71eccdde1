"""Which dimensions each fact can reach, and the joins that lead there.

Every table names its own dimensions and the columns that refer to another
table's key.  Walking those references from a fact finds all dimensions that
its metrics can be grouped by: an event reaches its item's availability, and
through the item's category the whole place in the category tree.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENTS, SESSIONS = "events", "sessions"


@dataclass(frozen=True)
class Table:
    """A table of the join graph; ``refers`` maps a column to the table whose column of that name is the key."""

    dimensions: tuple[str, ...]
    refers: Mapping[str, str] = field(default_factory=dict)


GRAPH = {
    EVENTS: Table(("event_date", "event_type", "visitor_id", "item_id"), {"item_id": "item_dimension"}),
    SESSIONS: Table(
        (
            "session_date",
            "has_view",
            "has_add_to_cart",
            "has_transaction",
            "is_single_event_session",
            "first_event_type",
            "last_event_type",
            "visitor_id",
        )
    ),
    "item_dimension": Table(("is_available", "category_id"), {"category_id": "category_dimension"}),
    "category_dimension": Table(
        (
            "parent_category_id",
            "root_category_id",
            "category_depth",
            "category_path",
            "is_root_category",
            "category_label",
            "root_category_label",
        )
    ),
}


def reachable_dimensions(table: str, graph: Mapping[str, Table] = GRAPH) -> list[str]:
    """The table's own dimensions, and those of all tables that it refers to, directly or not."""
    found, waiting, seen = [], [table], {table}
    while waiting:
        node = graph[waiting.pop(0)]
        found += [d for d in node.dimensions if d not in found]
        waiting += [t for t in node.refers.values() if t not in seen]
        seen.update(node.refers.values())
    return found


def left_join_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``right``, unique by ``key``, to ``left``; all rows stay.

    Rows without a key match nothing, so they are spread over all tasks rather
    than sent to the one that holds the null key.
    """
    others = [c for c in left.columns if c != key]
    keyed = left.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.xxhash64(*others)))
    same = (F.col("_key") == F.col("_matched")) & F.col(key).isNotNull()
    return keyed.join(right.withColumnRenamed(key, "_matched"), same, "left").drop("_key", "_matched")


def with_dimensions(name: str, df: DataFrame, wanted: Collection[str], tables: Mapping[str, DataFrame], graph: Mapping[str, Table] = GRAPH) -> DataFrame:
    """``df``, the rows of table ``name``, with the ``wanted`` dimensions that it lacks.

    The tables furthest from the fact are joined first, as they are the
    smallest; the fact itself is joined once for each table it refers to.
    """
    for key, other in graph[name].refers.items():
        missing = [d for d in wanted if d not in df.columns and d in reachable_dimensions(other, graph)]
        if missing:
            right = with_dimensions(other, tables[other], missing, tables, graph)
            df = left_join_many(df, right.select(key, *(d for d in missing if d != key)), key)
    return df
