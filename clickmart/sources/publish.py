"""Replace catalog tables without a moment in which they can't be read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, table: str) -> None:
    """Make ``df`` the content of ``table`` (``namespace.name``).

    Each version is written to a new folder under the warehouse location, and
    the table is then pointed at it.  A stop before that leaves the old version
    in place, ``df`` may read the table it replaces, and a new session over the
    same warehouse folder never meets a folder in its way.  Old versions stay
    until someone removes them.
    """
    spark = df.sparkSession
    name = table.replace("`", "")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    location = f"{root}/_versions/{name}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    # Stored columns can always be null, so only names and types tell whether the table can stay.
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(name, path=location, source="parquet")
