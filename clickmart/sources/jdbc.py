"""Export a table to a relational database over JDBC.

The target table is replaced (overwrite) in batches of 10,000 rows; the
number of rows written is counted while writing, without a second scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 10_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> int:
    """Write ``df`` to ``table`` at ``url`` and return the number of rows written."""
    observed = Observation(f"jdbc_{table}")
    writer = (
        df.observe(observed, F.count(F.lit(1)).alias("rows"))
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", int(batch_size))
        .options(**dict(properties or {}))
        .mode(mode)
    )
    writer.save()
    return int(observed.get["rows"])


def read_jdbc(spark, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` back from the database."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**dict(properties or {})).load()
