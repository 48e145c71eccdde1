"""clickmart: a Spark-native clickstream warehouse.

Raw visitor events, a category forest and item property snapshots go in;
sessionized event and session facts, item, category and calendar
dimensions, shared metric definitions and data-quality reports come out.
Every operator is a lazy ``DataFrame -> DataFrame`` transformation, so
Catalyst plans each job end to end.

Subpackages:

- ``sources``: raw table loaders, CSV readers, JDBC export, ingestion and
  catalog unions.
- ``operators``: staging, sessionization, dimensions, reshaping and checks.
- ``functions``: column builders (surrogate keys, safe arithmetic, URL
  parts, distances, rounding of time differences).
- ``plans``: the warehouse build, its audit, the metric layer and the
  reports built on the marts.
- ``streaming``: continuous sessionization, running daily counts and
  exactly-once file ingestion.
"""

__version__ = "0.1.0"
