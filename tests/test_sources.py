"""CSV readers, ingestion gating, contract reports and the warehouse build on small files."""

import os

import pytest

from clickmart.plans import warehouse as W
from clickmart.plans.warehouse_jobs import upsert_latest_properties, validate_raw_contracts
from clickmart.sources import ingest
from clickmart.sources.csv import read_events_csv, read_item_properties_csv
from clickmart.sources.tables import load_raw

HEADER = "timestamp,visitorid,event,itemid,transactionid\n"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_events_csv_keeps_text_and_nulls(spark, scratch_dir):
    path = _write(scratch_dir, "events.csv", HEADER + '1433221332117,100,view,200,\n1,2," view\t",,\n')
    rows = read_events_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1433221332117, 100, "view", 200, None), (1, 2, " view\t", None, None)]


def test_property_parts_keep_empty_strings_and_repeats(spark, scratch_dir):
    h = "timestamp,itemid,property,value\n"
    p1 = _write(scratch_dir, "p1.csv", h + '1,2,"888",""\n1,2,available,\n')
    p2 = _write(scratch_dir, "p2.csv", h + '1,2,"888",""\n3,4,categoryid, 12 \n')
    rows = sorted(tuple(r) for r in read_item_properties_csv(spark, [p1, p2]).collect())
    assert rows == [(1, 2, "888", ""), (1, 2, "888", ""), (1, 2, "available", None), (3, 4, "categoryid", " 12 ")]


def test_missing_file_names_the_path(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "nope.csv")
    with pytest.raises(FileNotFoundError, match="nope.csv"):
        read_events_csv(spark, missing)


def test_malformed_integer_fails(spark, scratch_dir):
    path = _write(scratch_dir, "bad.csv", HEADER + "1,2,view,x,\n")
    with pytest.raises(Exception):
        read_events_csv(spark, path).collect()


def _good_inputs(folder):
    ev = _write(folder, "events.csv", HEADER + "1433221332117,100,view,200,\n")
    tree = _write(folder, "tree.csv", "categoryid,parentid\n10,\n11,10\n")
    props = [
        _write(folder, "p1.csv", "timestamp,itemid,property,value\n1433221332117,200,available,1\n"),
        _write(folder, "p2.csv", "timestamp,itemid,property,value\n1433221332117,200,categoryid,10\n"),
    ]
    return ev, tree, props


def test_ingest_writes_all_or_nothing(spark, scratch_dir):
    ev, tree, props = _good_inputs(scratch_dir)
    report = {r.table_name: r.row_count for r in ingest.ingest_raw(spark, ev, tree, props, "raw_test").collect()}
    assert report == {"events": 1, "category_tree": 2, "item_properties": 2}
    # A null visitor in the events file: the job fails naming the column and changes nothing.
    bad = _write(scratch_dir, "bad_events.csv", HEADER + "1433221332117,,view,200,\n1,2,view,3,\n")
    more_tree = _write(scratch_dir, "tree2.csv", "categoryid,parentid\n10,\n11,10\n12,11\n")
    with pytest.raises(ValueError, match="visitorid"):
        ingest.ingest_raw(spark, bad, more_tree, props, "raw_test")
    assert spark.table("raw_test.category_tree").count() == 2
    with pytest.raises(FileNotFoundError):
        ingest.ingest_raw(spark, ev, tree, [props[0], os.path.join(scratch_dir, "gone.csv")], "raw_test")


def test_contract_report_and_gate(spark, sf001):
    report = {(r.dataset, r.column_name): (r.is_missing, r.null_count) for r in validate_raw_contracts(spark, sf001).collect()}
    assert len(report) == 7 and all(v == (False, 0) for v in report.values())
    # Made-up rows: a dataset lacking a required column.
    df = spark.createDataFrame([(1, None)], "categoryid long, parentid long").drop("categoryid")
    with pytest.raises(ValueError, match="categoryid"):
        ingest.gate_raw_contracts({"category_tree": df})


def test_build_and_audit(spark, sf001):
    report = {r.relation: r for r in W.build_warehouse(spark, load_raw(spark, sf001), "wh_test").collect()}
    assert len(report) == 11
    assert report["event_facts"].row_count == report["stage_events"].row_count == report["sessionize_events"].row_count
    assert report["date_dimension"].row_count == 365
    assert {r.materialization for r in report.values()} == {"view", "table"}
    audit = W.audit_warehouse(W.published_relations(spark, "wh_test"))
    rows = audit.collect()
    assert len(rows) == 77
    failing = {(r.relation, r.column_name) for r in rows if r.failures}
    assert ("sessionize_events", "item_id") in failing  # events without an item
    with pytest.raises(W.AuditFailed):
        W.gate_audit(audit)
    with pytest.raises(W.AuditFailed, match="sessionize_events.item_id"):
        W.build_warehouse(spark, load_raw(spark, sf001), "wh_test", fail_on_audit=True)
    # A rerun replaces every relation with identical contents.
    again = {r.relation: r.row_count for r in W.build_warehouse(spark, load_raw(spark, sf001), "wh_test").collect()}
    assert again == {k: v.row_count for k, v in report.items()}


def test_upsert_is_idempotent(spark, sf001):
    from clickmart.plans.incremental import upsert_latest
    from clickmart.plans.model_jobs import latest_item_properties
    from clickmart.sources.tables import read_item_property_part

    first = sorted(tuple(r) for r in upsert_latest_properties(spark, sf001).collect())
    full = sorted(tuple(r) for r in latest_item_properties(spark, sf001).collect())
    assert first == full
    part2 = read_item_property_part(spark, sf001, "item_properties_part2")
    again = sorted(tuple(r) for r in upsert_latest(spark, part2, "warehouse.latest_item_properties_incremental").collect())
    assert again == full
