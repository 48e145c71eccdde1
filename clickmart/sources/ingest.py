"""Load the raw CSV datasets into catalog tables, validating everything first.

All three datasets are parsed in full and checked against their contracts
(required columns present and filled) before the first table is written, so
a bad file leaves every existing raw table untouched.  Then the namespace is
created if absent and the three tables are overwritten.  A rerun after a
failure or a stop rebuilds the same three tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure
from clickmart.schemas import RAW_CONTRACTS
from clickmart.sources.csv import read_category_tree_csv, read_events_csv, read_item_properties_csv
from clickmart.sources.publish import publish_table

RAW_NAMESPACE = "raw"


def _validate(df: DataFrame, dataset: str, required: Sequence[str]) -> None:
    """Parse every column of ``df`` in one pass and gate on the contract.

    A malformed value raises the parser's error; a missing required column
    or a null in one raises ``ValueError`` naming the dataset and column.
    """
    missing = sorted(c for c in required if c not in df.columns)
    if missing:
        raise ValueError(f"{dataset}: required column {missing[0]} is missing")
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns],
    ).first()
    for c in required:
        nulls = row["_rows"] - row[c]
        if nulls:
            raise ValueError(f"{dataset}: required column {c} holds {nulls} null values")


def read_raw_csv(
    spark: SparkSession, events: str | Sequence[str], category_tree: str | Sequence[str], item_properties: Sequence[str]
) -> dict[str, DataFrame]:
    """The three raw datasets read from CSV, keyed by raw table name."""
    return {
        "events": read_events_csv(spark, events),
        "category_tree": read_category_tree_csv(spark, category_tree),
        "item_properties": read_item_properties_csv(spark, item_properties),
    }


def ingest_raw(
    spark: SparkSession,
    events: str | Sequence[str],
    category_tree: str | Sequence[str],
    item_properties: Sequence[str],
    namespace: str = RAW_NAMESPACE,
) -> DataFrame:
    """Validate the three CSV datasets, then overwrite ``<namespace>.<table>`` for each.

    Returns one row per table written with the number of rows written,
    counted while writing (no second scan).
    """
    configure(spark)
    datasets = read_raw_csv(spark, events, category_tree, item_properties)
    for name, df in datasets.items():
        _validate(df, name, RAW_CONTRACTS[name][1])
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    written: list[tuple[str, int]] = []
    for name, df in datasets.items():
        observed = Observation(f"ingest_{name}")
        publish_table(df.observe(observed, F.count(F.lit(1)).alias("rows")), f"`{namespace}`.`{name}`")
        written.append((name, int(observed.get["rows"])))
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def raw_contract_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """For each raw dataset and required column: missing?  null count?  (one pass per dataset)."""
    from functools import reduce

    from clickmart.operators.quality import contract_report

    parts = [contract_report(df, name, RAW_CONTRACTS[name][1]) for name, df in datasets.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def gate_raw_contracts(datasets: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` naming the first dataset and column that breaks its contract."""
    for name, df in datasets.items():
        _validate(df, name, RAW_CONTRACTS[name][1])
