"""Fixed schemas and required columns of the three raw datasets.

Raw inputs are never schema-inferred: every reader binds these types, and
the ingestion contract requires the listed columns to be present and filled.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("visitorid", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("transactionid", T.LongType()),
    ]
)

CATEGORY_TREE_SCHEMA = T.StructType(
    [
        T.StructField("categoryid", T.LongType()),
        T.StructField("parentid", T.LongType()),
    ]
)

ITEM_PROPERTIES_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Raw dataset name -> (schema, columns that must be present and non-null).
RAW_CONTRACTS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "events": (EVENTS_SCHEMA, ("timestamp", "visitorid", "event")),
    "category_tree": (CATEGORY_TREE_SCHEMA, ("categoryid",)),
    "item_properties": (ITEM_PROPERTIES_SCHEMA, ("timestamp", "itemid", "property")),
}

# The three funnel steps; any other event text is an off-vocabulary type.
VIEW = "view"
ADD_TO_CART = "addtocart"
TRANSACTION = "transaction"
FUNNEL_EVENT_TYPES = (VIEW, ADD_TO_CART, TRANSACTION)

# The two item properties the item dimension is built from.
CATEGORY_PROPERTY = "categoryid"
AVAILABLE_PROPERTY = "available"
