"""Session settings every job relies on.

Day boundaries, epoch conversions and session dates are defined in UTC, and
casts must fail loudly on malformed text, so each entry point calls
:func:`configure` on the session it is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the warehouse semantics depend on.

    The session time zone decides which calendar day an instant falls on;
    ANSI mode makes a non-numeric category id an error instead of a null.
    Adaptive execution is left on so joins against small dimensions can
    become broadcasts once their real size is known, and skewed shuffle
    partitions get split.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is whatever ``spark.checkpoint.dir`` names; it must be
    visible to every executor.  When it is unset, a ``_checkpoints`` folder
    under the catalog's warehouse location is used, which is shared storage
    too; a machine-local scratch folder would not survive the loss of an
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's state."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back, so that nothing computes it twice."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
