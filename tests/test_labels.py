"""Season, period, weekday and normalisation labels on hand-built boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstats.functions import labels as L

T = dt.datetime

# (pickup, dropoff, metered season, fhv season, calendar season, weekday name, weekday number)
SEASON_CASES = [
    (T(2019, 1, 6, 8, 0), T(2019, 1, 6, 8, 20), "winter", "Winter", "Winter", "Sunday", 1),
    (T(2019, 2, 27, 23, 50), T(2019, 2, 28, 0, 0), "winter", "Winter", "Winter", "Wednesday", 4),
    (T(2019, 2, 27, 23, 50), T(2019, 2, 28, 0, 1), "0", "Other", "Winter", "Wednesday", 4),
    (T(2019, 2, 28, 12, 0), T(2019, 2, 28, 12, 20), "0", "Other", "Winter", "Thursday", 5),
    (T(2019, 3, 10, 2, 30), T(2019, 3, 10, 2, 50), "spring", "Summer", "Spring", "Sunday", 1),
    (T(2019, 5, 30, 23, 0), T(2019, 6, 1, 1, 0), "0", "Other", "Spring", "Thursday", 5),
    (T(2019, 7, 4, 12, 0), T(2019, 7, 4, 12, 20), "summer", "Other", "Summer", "Thursday", 5),
    (T(2019, 10, 15, 12, 0), T(2019, 10, 15, 12, 20), "autumn", "Other", "Autumn", "Tuesday", 3),
    (T(2019, 12, 15, 12, 0), T(2019, 12, 15, 12, 20), "winter", "Other", "Winter", "Sunday", 1),
    (T(2018, 12, 31, 23, 50), T(2019, 1, 1, 0, 10), "0", "Other", "Winter", "Monday", 2),
    (T(2019, 4, 15, 12, 0), None, "0", "Other", "Spring", "Monday", 2),
    (None, T(2019, 4, 15, 12, 0), "0", "Other", None, None, None),
]


def _trips(spark, rows):
    return spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")


def test_season_and_weekday_boundaries(spark):
    df = _trips(spark, [(c[0], c[1]) for c in SEASON_CASES])
    p, d = "p", "d"
    got = df.select(
        "p", "d",
        L.season_metered(p, d).alias("metered"),
        L.season_fhv(p, d).alias("fhv"),
        L.season_by_month(p).alias("calendar"),
        L.weekday_name(p).alias("name"),
        L.weekday_number(p).alias("number"),
    ).collect()
    expected = {(c[0], c[1]): c[2:] for c in SEASON_CASES}
    assert len(got) == len(SEASON_CASES)
    for row in got:
        assert tuple(row[2:]) == expected[(row["p"], row["d"])], row


@pytest.mark.parametrize(
    "hour,metered,fhv",
    [(0, "midnight", "Late Night"), (3, "midnight", "Late Night"), (4, "midnight", "Morning"),
     (5, "midnight", "Morning"), (6, "morning", "Morning"), (10, "morning", "Morning"),
     (11, "morning", "Afternoon"), (12, "afternoon", "Afternoon"), (15, "afternoon", "Afternoon"),
     (16, "afternoon", "Evening"), (17, "afternoon", "Evening"), (18, "evening", "Evening"),
     (22, "evening", "Evening"), (23, "evening", None)],
)
def test_periods_by_hour(spark, hour, metered, fhv):
    df = spark.createDataFrame([(T(2019, 6, 3, hour, 59),)], "p timestamp_ntz")
    row = df.select(L.period_metered("p"), L.period_fhv("p")).first()
    assert tuple(row) == (metered, fhv)


def test_periods_of_missing_time(spark):
    df = spark.createDataFrame([(None,)], "p timestamp_ntz")
    assert tuple(df.select(L.period_metered("p"), L.period_fhv("p")).first()) == (
        "0", None)


def test_period_normalisation(spark):
    cases = [("midnight", "Late Night"), ("morning", "Morning"), ("Morning", "Morning"),
             ("afternoon", "Afternoon"), ("Afternoon", "Afternoon"), ("evening", "Evening"),
             ("Evening", "Evening"), ("Late Night", None), ("0", None), (None, None),
             ("MIDNIGHT", "Late Night")]
    df = spark.createDataFrame([(c[0],) for c in cases], "label string")
    got = {r[0]: r[1] for r in df.select("label", L.normalize_period("label")).collect()}
    assert got == dict(cases)


def test_hour_ignores_session_time_zone(spark):
    """Wall-clock times keep their hour whatever the session zone, even in a
    daylight-saving gap."""
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(T(2019, 3, 10, 2, 30), T(2019, 3, 10, 2, 50))],
                                   "p timestamp_ntz, d timestamp_ntz")
        row = df.select(F.hour("p"), L.season_metered("p", "d"), L.weekday_name("p")).first()
        assert tuple(row) == (2, "spring", "Sunday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_bin_label_rejects_mismatched_edges(spark):
    with pytest.raises(ValueError):
        L.bin_label("x", [0, 1], ["a", "b"])
