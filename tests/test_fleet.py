"""Fleet and charge reports on a few trips written out by hand."""

from __future__ import annotations

import datetime as dt

from tripstats.plans import fleet


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2019, 5, day, hour, minute)


def test_peak_counts_half_open_trips_and_carries_over_midnight(spark):
    trips = spark.createDataFrame([
        ("yellow", at(1, 9), at(1, 10)), ("yellow", at(1, 10), at(1, 11)), ("yellow", at(1, 10, 30), at(1, 12)),
        ("yellow", at(1, 23), at(2, 1)), ("yellow", at(3, 0), at(5, 0)), ("yellow", at(4, 8), None),
    ], "service string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
    rows = {r.trip_date.isoformat(): (r.max_underway, r.first_reached)
            for r in fleet.peak_trips_underway(trips, ["yellow"]).collect()}
    assert len(rows) == 365
    assert rows["2019-05-01"] == (2, at(1, 10, 30))
    assert rows["2019-05-02"] == (1, at(2, 0))
    assert rows["2019-05-03"] == (0, at(3, 0))


def test_trips_pool_up_to_exactly_five_minutes_apart(spark):
    trips = spark.createDataFrame([
        ("yellow", at(1, 9, 3), at(1, 10), 1, 7), ("green", at(1, 9, 8), at(1, 10), 1, 8),
        ("yellow", at(1, 9, 14), at(1, 10), 1, 7), ("yellow", at(1, 9, 14), at(1, 10), 1, 7),
        ("yellow", at(1, 9, 8), at(1, 10), 2, 9), ("yellow", at(1, 9, 8), at(1, 10), 3, 99),
    ], "service string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_location_id long, dropoff_location_id long")
    zones = spark.createDataFrame([(7, "A"), (8, "A"), (9, "B")], "LocationID long, Borough string")
    rows = {tuple(r) for r in fleet.poolable_trips_by_location(trips, zones).collect()}
    assert rows == {(1, 3, 2), (2, 1, 0)}


def test_audit_finds_wrong_totals_and_unusual_fares(spark):
    charges = ", ".join(f"{c} double" for c in fleet.CHARGES)
    rest = [None] * 6
    trips = spark.createDataFrame(
        [("yellow", None, None, None, 5, 10.0, 10.0, *rest), ("yellow", None, None, None, 5, 12.0, 12.0, *rest),
         ("yellow", None, None, None, 5, 51.0, 51.0, *rest), ("yellow", None, None, 5, None, 60.0, 61.0, *rest)],
        "service string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_location_id long, "
        f"dropoff_location_id long, fare double, total_amount double, {charges.removeprefix('fare double, ')}")
    found = {(r.fare, r.failed_check, r.expected) for r in fleet.audit_metered_charges(trips).collect()}
    assert found == {(60.0, "total", 60.0)}
    found = {(r.fare, r.failed_check, r.expected) for r in fleet.audit_metered_charges(trips.where("fare != 12").union(
        trips.where("fare = 10"))).collect()}
    assert (51.0, "route", 10.0) in found
