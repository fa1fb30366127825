"""Reports on hand-built label rows and zone tables (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import rows as R
from tripstats.plans import reports

LABELS = "pickup_time timestamp_ntz, season string, pickup_period string, day_of_week string"
P = dt.datetime(2019, 6, 3, 9, 0)


def _trips(spark, seasons=(), periods=(), days=()):
    data = ([(P, s, "x", "Monday") for s in seasons] + [(P, "x", p, "Monday") for p in periods]
            + [(P, "x", "x", d) for d in days])
    return spark.createDataFrame(data, LABELS)


def test_stored_seasons_do_not_merge_spellings(spark):
    trips = _trips(spark, seasons=["winter", "winter", "Winter", "Winter", "spring", "spring",
                                   "spring"])
    assert [tuple(r) for r in reports.top_season_stored(trips).collect()] == [("spring", 3)]


def test_stored_period_null_group_can_win(spark):
    trips = _trips(spark, periods=["Late Night"] * 3 + ["midnight"] * 2 + [None] * 5)
    counts = reports.pickup_period_counts_stored(trips.where("pickup_period <> 'x' OR "
                                                             "pickup_period IS NULL"))
    assert {tuple(r) for r in counts.collect()} == {("Late Night", 3), ("midnight", 2), (None, 5)}
    assert [tuple(r) for r in reports.top_pickup_period_stored(
        trips.where("pickup_period IS DISTINCT FROM 'x'")).collect()] == [(None, 5)]


def test_normalized_period_merges_case_and_returns_all_ties(spark):
    trips = _trips(spark, periods=["morning", "morning", "Morning", "evening", "evening",
                                   "evening"])
    only = trips.where("pickup_period <> 'x'")
    got = {tuple(r) for r in reports.top_pickup_period_normalized(only).collect()}
    assert got == {("Morning", 3), ("Evening", 3)}
    assert [tuple(r) for r in reports.top_pickup_period_stored(only).collect()] == [("evening", 3)]


def test_normalized_late_night_and_zero_join_the_null_group(spark):
    trips = _trips(spark, periods=["Late Night"] * 3 + ["midnight"] * 2 + [None] * 5)
    only = trips.where("pickup_period IS DISTINCT FROM 'x'")
    got = {tuple(r) for r in reports.top_pickup_period_normalized(only).collect()}
    assert got == {(None, 3)}


def test_weekday_reports_agree(spark):
    data = [(dt.datetime(2019, 6, 3 + i % 2, 9, 0), "x", "x",
             "Monday" if i % 2 == 0 else "Tuesday") for i in range(5)]
    trips = spark.createDataFrame(data, LABELS)
    stored = {tuple(r) for r in reports.weekday_counts_stored(trips).collect()}
    named = {tuple(r) for r in reports.weekday_name_counts(trips).collect()}
    numbered = {tuple(r) for r in reports.weekday_number_counts(trips).collect()}
    assert stored == named == {("Monday", 3), ("Tuesday", 2)}
    assert numbered == {(2, 3), (3, 2)}


def test_lookup_only_reports(spark):
    zones = R.zones_fixture(spark)
    assert [tuple(r) for r in reports.top_zone_name_by_lookup_rows(zones).collect()] == [
        ("zone_103", 3)]
    assert [tuple(r) for r in reports.top_service_zone_by_lookup_rows(zones).collect()] == [
        ("outer", 211)]


def test_zone_revenue_merges_shared_names_and_drops_unknown_ids(spark):
    zones = R.zones_fixture(spark)
    schema = "pickup_location_id bigint, total_amount double"
    yellow = spark.createDataFrame([(56, 10.0), (57, 10.0), (1, 15.0), (266, 99.0), (None, 5.0)],
                                   schema)
    green = spark.createDataFrame([(1, 30.0)], schema)
    assert [tuple(r) for r in reports.top_zone_by_revenue([yellow, yellow], zones).collect()] == [
        ("zone_56", 40.0)]
    assert [tuple(r) for r in reports.top_zone_by_revenue([yellow, green], zones).collect()] == [
        ("zone_1", 45.0)]


def test_no_trips_give_no_rows(spark):
    empty = spark.createDataFrame([], LABELS)
    for report in (reports.top_season_stored, reports.top_season_by_month,
                   reports.top_pickup_period_stored, reports.top_pickup_period_normalized,
                   reports.top_weekday_stored, reports.top_weekday_number,
                   reports.top_weekday_name):
        assert report(empty).count() == 0


def test_busiest_zone_per_service_keeps_ties_and_merges_shared_names(spark):
    from tripstats.plans.analytics import top_pickup_zone_per_service

    zones = R.zones_fixture(spark)
    trips = spark.createDataFrame(
        [("yellow", 56), ("yellow", 57), ("yellow", 1), ("yellow", 1), ("yellow", 266),
         ("yellow", 266), ("yellow", 266), ("green", 2), ("green", 3), ("fhv", None)],
        "service string, pickup_location_id bigint")
    got = {tuple(r) for r in top_pickup_zone_per_service(trips, zones).collect()}
    assert got == {("yellow", "zone_56", 2), ("yellow", "zone_1", 2), ("green", "zone_2", 1),
                   ("green", "zone_3", 1)}


def test_fhv_bases_are_trimmed_and_upper_cased(spark):
    from tripstats.plans.quality import fhv_base_trip_counts

    raw = R.fhv(spark,
                {"dispatching_base_num": "b00123 ", "Affiliated_base_number": "B00123"},
                {"dispatching_base_num": "B00123", "Affiliated_base_number": "B09999",
                 "SR_Flag": 1.0},
                {"dispatching_base_num": None, "Affiliated_base_number": None})
    got = {tuple(r) for r in fhv_base_trip_counts(raw).collect()}
    assert got == {("B00123", 2, 1, 1), (None, 1, 0, 0)}


def test_object_arrival_lag_counts_only_monthly_trip_objects(spark):
    from tripstats.plans.quality import object_arrival_lag_by_month

    # object listing made up for the test
    objects = spark.createDataFrame([
        ("yellow/2019/yellow_tripdata_2019-01-p000-000.parquet", 10, dt.datetime(2019, 2, 11, 12, 0)),
        ("yellow/2019/yellow_tripdata_2019-01-p001-000.parquet", 10, dt.datetime(2019, 1, 31, 12, 0)),
        ("yellow/2019/yellow_tripdata_2019-13-p000-000.parquet.tmp", 1, dt.datetime(2019, 3, 1)),
        ("yellow/2019/_SUCCESS-p000", 0, dt.datetime(2019, 3, 1)),
        ("yellow/2019_reprocessed/yellow_tripdata_2019-q1-p000.parquet", 5, dt.datetime(2020, 1, 1)),
        ("green/2019/green_tripdata_2019-12-p000-000.parquet", 7, dt.datetime(2019, 12, 30, 23, 0)),
    ], "object_name string, size_bytes bigint, updated_at timestamp_ntz")
    got = {(r.service, r.month): (r.n_objects, r.max_lag_days)
           for r in object_arrival_lag_by_month(objects).collect()}
    assert got == {("yellow", 1): (2, 10), ("green", 12): (1, -2)}


def test_late_arrivals_use_sixty_days_after_month_end(spark):
    from tripstats.plans.quality import late_arrival_counts

    # trips and listing made up for the test
    trips = spark.createDataFrame([
        ("yellow", dt.datetime(2019, 1, 20, 8, 0), "f_early"),
        ("yellow", dt.datetime(2019, 1, 21, 8, 0), "f_late"),
        ("yellow", dt.datetime(2019, 1, 22, 8, 0), "f_unlisted"),
        ("yellow", dt.datetime(2018, 12, 31, 8, 0), "f_late"),
    ], "service string, pickup_time timestamp_ntz, source_file string")
    objects = spark.createDataFrame([
        ("f_early", 1, dt.datetime(2019, 4, 2, 0, 0)),      # exactly 60 days after Feb 1
        ("f_late", 1, dt.datetime(2019, 4, 2, 0, 0, 1)),    # one second more
    ], "object_name string, size_bytes bigint, updated_at timestamp_ntz")
    got = [tuple(r) for r in late_arrival_counts(trips, objects).collect()]
    assert got == [("yellow", 1, 3, 1)]
