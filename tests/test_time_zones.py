"""Wall-clock results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from orderlake.plans import audits, calendar, gold, lifecycle, orders
from tests.helpers import rows

JOBS = [gold.gold_avg_delivery_time, orders.stuck_orders, orders.open_order_backlog,
        audits.future_dated_events, calendar.daily_status_snapshot, lifecycle.delivery_spans,
        orders.cohort_delivery_rate]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_zone(spark, small, job):
    utc = rows(job(spark, small))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = rows(job(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
