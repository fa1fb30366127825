"""The daily zone summary over deliveries written out by hand."""

from __future__ import annotations

import datetime as dt

import rows as R
from tripstats.plans.day_summary import ZoneDaySummary
from tripstats.services import FHV, YELLOW

A, B = "yellow/2019/a.parquet", "yellow/2019/b.parquet"


def trip(file: str, day: int, location: int | None = 10, paid: float | None = 12.0) -> dict:
    return {"source_file": file, "tpep_pickup_datetime": dt.datetime(2019, 3, day, 8, paid is None),
            "PULocationID": location, "total_amount": paid}


def rows_of(summary: ZoneDaySummary) -> set[tuple]:
    return {(r.service, r.pickup_date.day, r.pickup_location_id, r.zone, r.n_trips, r.revenue, r.distance)
            for r in summary.read().collect()}


def test_a_file_delivered_again_replaces_its_share(spark, tmp_path):
    summary, zones = ZoneDaySummary(spark, str(tmp_path)), R.zones_fixture(spark)
    assert rows_of(summary) == set()
    summary.deliver(R.yellow(spark, trip(A, 5), trip(A, 5, paid=None), trip(A, 6), trip(A, 7, location=None)), YELLOW, zones)
    summary.deliver(R.yellow(spark, trip(B, 5, paid=1.0), trip(B, 8, location=999)), YELLOW, zones)
    first = {("yellow", 5, 10, "zone_10", 3, 13.0, 6.0), ("yellow", 6, 10, "zone_10", 1, 12.0, 2.0),
             ("yellow", 8, 999, None, 1, 12.0, 2.0)}
    assert rows_of(summary) == first
    summary.deliver(R.yellow(spark), YELLOW, zones)  # nothing new
    assert rows_of(summary) == first
    summary.deliver(R.yellow(spark, trip(A, 9, paid=None)), YELLOW, zones)
    summary.deliver(R.fhv(spark, {}), FHV, zones)
    assert rows_of(summary) == {
        ("yellow", 5, 10, "zone_10", 1, 1.0, 2.0), ("yellow", 8, 999, None, 1, 12.0, 2.0),
        ("yellow", 9, 10, "zone_10", 1, None, 2.0), ("fhv", 5, 10, "zone_10", 1, None, None)}
