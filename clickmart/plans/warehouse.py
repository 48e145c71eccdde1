"""Full rebuild of the warehouse and the audit of its declared checks.

``build_warehouse`` publishes the staging and intermediate layers as views
and the item properties plus the five marts as tables, overwriting
everything on every run, so a rerun (also after an interrupted run) gives
identical contents.  The sessionized events feed both facts; they are
written to the shared checkpoint folder once, so the sessionizing
shuffle runs once and both facts see the same numbering.

``audit_warehouse`` runs the 77 declared not-null and unique checks and
reports each check's failure count; :func:`gate_audit` raises after all of
them ran if any failed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure, materialized
from clickmart.plans.models import Models
from clickmart.sources.publish import publish_table
from clickmart.sources.tables import RawTables

WAREHOUSE_NAMESPACE = "warehouse"


@dataclass(frozen=True)
class Relation:
    name: str
    layer: str
    materialization: str


# Publication order: each relation only depends on earlier ones.
RELATIONS = (
    Relation("stage_events", "staging", "view"),
    Relation("stage_category_tree", "staging", "view"),
    Relation("stage_item_properties", "staging", "view"),
    Relation("sessionize_events", "intermediate", "view"),
    Relation("category_hierarchy", "intermediate", "view"),
    Relation("latest_item_properties", "intermediate", "table"),
    Relation("event_facts", "marts", "table"),
    Relation("session_facts", "marts", "table"),
    Relation("item_dimension", "marts", "table"),
    Relation("category_dimension", "marts", "table"),
    Relation("date_dimension", "marts", "table"),
)


def build_warehouse(
    spark: SparkSession,
    raw: RawTables,
    namespace: str = WAREHOUSE_NAMESPACE,
    audit: bool = False,
    fail_on_audit: bool = False,
    **model_options,
) -> DataFrame:
    """Rebuild every relation from ``raw`` and report (relation, layer, materialization, row_count).

    Views are registered as session views under their relation names;
    tables are written to ``<namespace>.<relation>`` with overwrite.  Table
    row counts are observed while writing, view row counts by counting the
    view.  With ``audit`` the declared checks run after the build and their
    report is published as the session view ``warehouse_audit``, whose column
    ``build_failed`` is true if any of them failed; with
    ``fail_on_audit`` as well, the build then raises :class:`AuditFailed`
    (after every check ran) if any check failed.
    """
    configure(spark)
    models = Models(spark, raw, **model_options)
    # Written once: both facts and the view read the same rows.
    models.numbered_events = materialized(models.numbered_events, "sessionized")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    report = []
    for rel in RELATIONS:
        df = getattr(models, rel.name)
        if rel.materialization == "view":
            df.createOrReplaceTempView(rel.name)
            count = df.count()
        else:
            observed = Observation(f"build_{rel.name}")
            publish_table(df.observe(observed, F.count(F.lit(1)).alias("rows")), f"`{namespace}`.`{rel.name}`")
            count = int(observed.get["rows"])
        report.append((rel.name, rel.layer, rel.materialization, count))
    if audit or fail_on_audit:
        checks = audit_warehouse(published_relations(spark, namespace))
        results = checks.collect()  # one row per declared check
        marked = spark.createDataFrame(results, checks.schema).withColumn("build_failed", F.lit(any(r["failures"] for r in results)))
        marked.createOrReplaceTempView("warehouse_audit")
        failed = [r.asDict() for r in results if r["failures"]]
        if fail_on_audit and failed:
            raise AuditFailed(failed)
    return spark.createDataFrame(
        report, "relation string, layer string, materialization string, row_count bigint"
    )


def published_relations(spark: SparkSession, namespace: str = WAREHOUSE_NAMESPACE) -> dict[str, DataFrame]:
    """The relations published by :func:`build_warehouse`, by name."""
    out = {}
    for rel in RELATIONS:
        name = rel.name if rel.materialization == "view" else f"`{namespace}`.`{rel.name}`"
        out[rel.name] = spark.table(name)
    return out


# Declared checks: relation -> (not-null columns, unique columns).
_SESSION_FACT_COLUMNS = (
    "session_id",
    "visitor_id",
    "session_started_at",
    "session_ended_at",
    "session_date",
    "session_duration_seconds",
    "event_count",
    "view_count",
    "add_to_cart_count",
    "transaction_count",
    "distinct_item_count",
    "has_view",
    "has_add_to_cart",
    "has_transaction",
    "is_single_event_session",
    "first_event_type",
    "last_event_type",
)
_DATE_COLUMNS = (
    "date_id",
    "date",
    "day_of_week_number",
    "day_name",
    "day_of_month",
    "day_of_year",
    "is_weekend",
    "week_start_date",
    "week_of_year",
    "month_number",
    "month_name",
    "month_start_date",
    "quarter_number",
    "quarter_name",
    "quarter_start_date",
    "year",
    "year_start_date",
)
DECLARED_CHECKS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "stage_events": (("event_timestamp", "visitor_id", "event_type"), ()),
    "stage_category_tree": (("category_id",), ("category_id",)),
    "stage_item_properties": (("snapshot_timestamp", "item_id", "property_name", "property_value"), ()),
    "sessionize_events": (("session_id", "visitor_id", "item_id", "event_timestamp", "event_type"), ()),
    "latest_item_properties": (("item_id", "property_name", "property_value", "property_updated_at"), ()),
    "category_hierarchy": (
        ("category_id", "root_category_id", "category_depth", "category_path"),
        ("category_id",),
    ),
    "event_facts": (
        ("event_id", "visitor_id", "item_id", "event_timestamp", "event_date", "event_type"),
        ("event_id",),
    ),
    "session_facts": (_SESSION_FACT_COLUMNS, ("session_id",)),
    "item_dimension": (("item_id",), ("item_id",)),
    "category_dimension": (
        (
            "category_id",
            "root_category_id",
            "category_depth",
            "category_path",
            "is_root_category",
            "category_label",
            "root_category_label",
        ),
        ("category_id",),
    ),
    "date_dimension": (_DATE_COLUMNS, ("date_id", "date")),
}


def audit_warehouse(relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check: relation, column_name, check_name, failures.

    Not-null failures are the rows holding null, counted for all of a
    relation's columns in a single aggregation.  Unique failures are the
    number of distinct non-null values that occur more than once.
    """
    parts = []
    for relation, (not_null, unique) in DECLARED_CHECKS.items():
        df = relations[relation]
        if not_null:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
            parts.append(
                counts.unpivot([], list(not_null), "column_name", "failures").select(
                    F.lit(relation).alias("relation"),
                    "column_name",
                    F.lit("not_null").alias("check_name"),
                    F.col("failures").cast("bigint"),
                )
            )
        for c in unique:
            repeated = (
                df.filter(F.col(c).isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
            )
            parts.append(
                repeated.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(relation).alias("relation"),
                    F.lit(c).alias("column_name"),
                    F.lit("unique").alias("check_name"),
                    F.col("failures").cast("bigint"),
                )
            )
    return reduce(lambda a, b: a.unionByName(b), parts)


class AuditFailed(RuntimeError):
    def __init__(self, failed: list):
        self.failed = failed
        names = ", ".join(f"{r['relation']}.{r['column_name']} {r['check_name']}" for r in failed)
        super().__init__(f"{len(failed)} warehouse checks failed: {names}")


def gate_audit(report: DataFrame) -> None:
    """Raise :class:`AuditFailed` listing every failing check (all checks run first)."""
    failed = [r.asDict() for r in report.filter(F.col("failures") > 0).collect()]
    if failed:
        raise AuditFailed(failed)
