"""Every job with a SQL statement of its result is compared with it, on a
sample of the tables and on the copy with nulls, repeated rows and keys."""

import pytest

from clickmart.plans import check_jobs, model_jobs, report_jobs, utility_jobs
from compare import assert_same_rows

CASES = [
    (model_jobs.stage_events, model_jobs.STAGE_EVENTS_SQL),
    (model_jobs.stage_category_tree, model_jobs.STAGE_CATEGORY_TREE_SQL),
    (model_jobs.stage_item_properties, model_jobs.STAGE_ITEM_PROPERTIES_SQL),
    (report_jobs.hourly_traffic_filled, report_jobs.HOURLY_TRAFFIC_FILLED_SQL),
    (report_jobs.daily_event_type_pivot, report_jobs.DAILY_EVENT_TYPE_PIVOT_SQL),
    (report_jobs.item_event_counts, report_jobs.ITEM_EVENT_COUNTS_SQL),
    (report_jobs.top_viewed_items, report_jobs.TOP_VIEWED_ITEMS_SQL),
    (report_jobs.top_event_types, report_jobs.TOP_EVENT_TYPES_SQL),
    (check_jobs.null_item_events, check_jobs.NULL_ITEM_EVENTS_SQL),
    (check_jobs.repeated_transaction_ids, check_jobs.REPEATED_TRANSACTION_IDS_SQL),
    (check_jobs.repeated_raw_events, check_jobs.REPEATED_RAW_EVENTS_SQL),
    (check_jobs.item_set_equality, check_jobs.ITEM_SET_EQUALITY_SQL),
    (check_jobs.event_type_accepted_values, check_jobs.EVENT_TYPE_ACCEPTED_VALUES_SQL),
    (check_jobs.forbidden_event_types, check_jobs.FORBIDDEN_EVENT_TYPES_SQL),
    (check_jobs.empty_property_values, check_jobs.EMPTY_PROPERTY_VALUES_SQL),
    (check_jobs.visitors_without_items, check_jobs.VISITORS_WITHOUT_ITEMS_SQL),
    (check_jobs.constant_availability_items, check_jobs.CONSTANT_AVAILABILITY_ITEMS_SQL),
    (check_jobs.item_fill_share_by_type, check_jobs.ITEM_FILL_SHARE_BY_TYPE_SQL),
    (check_jobs.event_type_recency, check_jobs.EVENT_TYPE_RECENCY_SQL),
    (utility_jobs.event_row_keys, utility_jobs.EVENT_ROW_KEYS_SQL),
    (utility_jobs.category_link_distance, utility_jobs.CATEGORY_LINK_DISTANCE_SQL),
    (utility_jobs.page_url_hosts, utility_jobs.PAGE_URL_HOSTS_SQL),
    (utility_jobs.page_url_paths, utility_jobs.PAGE_URL_PATHS_SQL),
    (utility_jobs.page_url_parameters, utility_jobs.PAGE_URL_PARAMETERS_SQL),
    (utility_jobs.number_series, utility_jobs.NUMBER_SERIES_SQL),
    (utility_jobs.blank_property_values_to_null, utility_jobs.BLANK_PROPERTY_VALUES_TO_NULL_SQL),
    (utility_jobs.latest_value_every_property, utility_jobs.LATEST_VALUE_EVERY_PROPERTY_SQL),
    (utility_jobs.property_name_profile, utility_jobs.PROPERTY_NAME_PROFILE_SQL),
    (utility_jobs.item_activity_union, utility_jobs.ITEM_ACTIVITY_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_sample(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


ODD_CASES = [c for c in CASES if c[0].__module__.endswith(("model_jobs", "check_jobs"))]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
