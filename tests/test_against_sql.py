"""Each job checked against a DuckDB statement of what it returns, on the
sf0.01 tables and on the small table copy with nulls, repeats and
repeated keys."""

from __future__ import annotations

import pytest

from shoplens.plans import activity, cdc, logs, orders, reports, users, warehouse
from shoplens.streaming import history
from shoplens.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck

CASES = {
    "startup_records": (activity.startup_records, activity.STARTUP_RECORDS_SQL),
    "startup_time_buckets": (activity.startup_time_buckets, activity.STARTUP_TIME_BUCKETS_SQL),
    "first_startup_per_day": (activity.first_startup_per_day, activity.FIRST_STARTUP_PER_DAY_SQL),
    "records_for_day": (activity.records_for_day, activity.FIRST_STARTUPS_ON_DAY_SQL),
    "unseen_startups": (activity.unseen_startups, activity.UNSEEN_STARTUPS_SQL),
    "active_device_set": (activity.active_device_set, activity.ACTIVE_DEVICE_SET_SQL),
    "events_by_type_daily": (activity.events_by_type_daily, activity.EVENTS_PER_DAY_AND_ACTION_SQL),
    "dau_total": (activity.dau_total, activity.DEVICES_ON_DAY_SQL),
    "dau_by_hour": (activity.dau_by_hour, activity.FIRST_LAUNCH_HOURS_ON_DAY_SQL),
    "new_device_total": (activity.new_device_total, activity.NEW_DEVICES_ON_DAY_SQL),
    "late_startup_report": (activity.late_startup_report, activity.LATE_LAUNCHES_PER_DAY_SQL),
    "dau_daily_series": (activity.dau_daily_series, activity.DEVICES_PER_DAY_SQL),
    "dau_by_hour_series": (activity.dau_by_hour_series, activity.FIRST_LAUNCH_HOURS_PER_DAY_SQL),
    "new_devices_daily_series": (activity.new_devices_daily_series, activity.NEW_DEVICES_PER_DAY_SQL),
    "dau_local_zone": (activity.dau_local_zone, activity.DEVICES_PER_SHANGHAI_DAY_SQL),
    "daily_active_batch": (activity.daily_active_batch, activity.FIRST_STARTUP_PER_DAY_SQL),
    "daily_active_resume": (activity.daily_active_resume, activity.UNRECORDED_FIRST_STARTUPS_SQL),
    "order_records": (orders.order_records, orders.ORDER_RECORDS_SQL),
    "order_time_buckets": (orders.order_time_buckets, orders.ORDER_TIME_BUCKETS_SQL),
    "orders_for_day": (orders.orders_for_day, orders.ORDERS_ON_DAY_SQL),
    "order_amount_by_hour": (orders.order_amount_by_hour, orders.AMOUNT_PER_HOUR_ON_DAY_SQL),
    "order_amount_total": (orders.order_amount_total, orders.AMOUNT_ON_DAY_SQL),
    "order_amount_daily_series": (orders.order_amount_daily_series, orders.ORDERS_AND_AMOUNT_PER_DAY_SQL),
    "order_amount_by_hour_series": (orders.order_amount_by_hour_series, orders.AMOUNT_PER_HOUR_SQL),
    "repeated_order_ids": (orders.repeated_order_ids, orders.REPEATED_ORDER_IDS_SQL),
    "amount_hours_vs_yesterday": (orders.amount_hours_vs_yesterday, orders.AMOUNT_HOURS_VS_DAY_BEFORE_SQL),
    "orders_batch_rebuild": (orders.orders_batch_rebuild, orders.ORDER_TIME_BUCKETS_SQL),
    "request_log_source": (logs.request_log_source, logs.REQUEST_LOGS_SQL),
    "route_logs": (logs.route_logs, logs.LOG_TOPICS_SQL),
    "tag_log_type": (logs.tag_log_type, logs.LOG_LINE_TYPES_SQL),
    "log_reject_report": (logs.log_reject_report, logs.REJECTED_REQUESTS_PER_DAY_SQL),
    "cdc_inserts": (cdc.cdc_inserts, cdc.ORDER_INSERT_ENTRIES_SQL),
    "order_table_mirror": (cdc.order_table_mirror, cdc.CURRENT_ORDERS_SQL),
    "order_status_breakdown": (cdc.order_status_breakdown, cdc.ORDERS_PER_DAY_AND_STATUS_SQL),
    "topic_history_stream": (history.topic_history_stream, history.TOPIC_HISTORY_SQL),
    "action_table_rebuild": (users.action_table_rebuild, users.ACTIONS_WITH_LAUNCH_SQL),
    "device_retention": (users.device_retention, users.RETURNING_DEVICES_SQL),
    "daily_user_conversion": (users.daily_user_conversion, users.CONVERTED_USERS_PER_DAY_SQL),
    "category_sales_daily": (warehouse.category_sales_daily, warehouse.SALES_PER_CATEGORY_LEVEL_SQL),
    "sale_detail_build": (warehouse.sale_detail_build, warehouse.BUILT_SALE_DETAIL_SQL),
    "order_history_table": (cdc.order_history_table, cdc.ORDER_STATES_SQL),
    "visit_table_rebuild": (users.visit_table_rebuild, users.VISITS_SQL),
    "channel_order_value": (users.channel_order_value, users.USERS_AND_ORDERS_PER_CHANNEL_SQL),
    "served_daily_totals": (reports.refreshed_daily_totals, reports.DAY_TILES_SQL),
    "warehouse_day_scan": (warehouse.warehouse_day_scan, warehouse.SALE_DETAIL_ON_DAY_SQL),
    "sale_detail_projection": (warehouse.sale_detail_projection, warehouse.TYPED_SALE_DETAIL_SQL),
    "sale_detail_export": (warehouse.sale_detail_export, warehouse.TYPED_SALE_DETAIL_ON_DAY_SQL),
    "daily_totals": (reports.daily_totals, reports.DAY_TILES_SQL),
    "dau_hours_vs_yesterday": (reports.dau_hours_vs_yesterday, reports.FIRST_LAUNCH_HOURS_VS_DAY_BEFORE_SQL),
    "daily_reports_backfill": (reports.daily_reports_backfill, reports.DAY_TILES_PER_DAY_SQL),
    "new_device_hours_vs_yesterday": (reports.new_device_hours_vs_yesterday,
                                      reports.NEW_DEVICE_HOURS_VS_DAY_BEFORE_SQL),
    "order_count_hours_vs_yesterday": (reports.order_count_hours_vs_yesterday,
                                       reports.ORDER_COUNT_HOURS_VS_DAY_BEFORE_SQL),
    "message_reject_report": (reports.message_reject_report, reports.REJECTED_MESSAGES_PER_TOPIC_SQL),
    "delivery_duplicate_report": (reports.delivery_duplicate_report, reports.REDELIVERY_PER_TOPIC_SQL),
    "topic_source": (reports.topic_source, reports.STARTUP_TOPIC_MESSAGES_SQL),
    "stream_dau_counts": (streams.stream_dau_counts, activity.DEVICES_PER_DAY_SQL),
    "new_orders_stream": (streams.new_orders_stream, orders.ORDER_TIME_BUCKETS_SQL),
    "stream_order_amount_by_hour": (streams.stream_order_amount_by_hour, orders.ORDERS_AND_AMOUNT_PER_HOUR_SQL),
    "serving_table_sink": (streams.serving_table_sink, activity.FIRST_STARTUP_PER_DAY_SQL),
    "startup_filter_counts": (streams.startup_filter_counts, activity.STARTUP_FILTER_TOTALS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
