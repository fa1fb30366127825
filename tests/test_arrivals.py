"""Service tables that grow load by load, and folders as delivered (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

import rows as R
from tripstats.plans import arrivals, reports


def test_last_month_equals_the_reports_over_all_trips(spark, tiny_dir):
    rows = arrivals.run_monthly_questions_report(spark, tiny_dir).collect()
    last = {r.question: r for r in rows if r.report_month == max(x.report_month for x in rows)}
    assert last["season"][2:] == tuple(reports.run_top_season_by_month(spark, tiny_dir).first())
    assert last["weekday"][2:] == tuple(reports.run_top_weekday_name(spark, tiny_dir).first())
    assert last["period"][2:] == tuple(reports.run_top_pickup_period_normalized(spark, tiny_dir).first())
    zone, paid = reports.run_top_zone_by_revenue_metered(spark, tiny_dir).first()
    assert last["revenue"].answer == zone and last["revenue"].value == pytest.approx(paid)
