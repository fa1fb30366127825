"""Readers: object-name prefix selection and the zone lookup CSV (rows made up for the tests)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tripstats.sources.raw import name_has_prefix, read_trip_files, read_zone_csv, select_prefix


def test_zone_csv_keeps_placeholder_text_and_white_space(spark):
    folder = tempfile.mkdtemp(prefix="tripstats-csv-")
    path = os.path.join(folder, "zones.csv")
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"Eastport","Old Airfield","Airports"',
        '2,"Northside","Mill Lane","Outer Zone"',
        '3,"Northside","Mill Lane","Outer Zone"',
        '4,"Harbour","Smith\'s Quay/Fish Market","Metro Zone"',
        '5,"Hilltop","Upper Field/Lower Field ","Outer Zone"',
        '6,"Unknown","NV","N/A"',
        '7,"Unknown","NA","N/A"',
    ]
    with open(path, "w", newline="") as out:
        out.write("\r\n".join(lines) + "\r\n")
    zones = read_zone_csv(spark, path)
    rows = {r.LocationID: r for r in zones.collect()}
    assert len(rows) == 7
    assert (rows[6].Zone, rows[7].Zone, rows[7].service_zone) == ("NV", "NA", "N/A")
    assert rows[5].Zone.endswith(" ")
    assert rows[4].Zone == "Smith's Quay/Fish Market"
    assert dict(zones.dtypes)["LocationID"] == "bigint"


def test_prefix_is_plain_and_case_sensitive(spark):
    names = ["yellow/2019/a.parquet", "yellow/2019_reprocessed/b.parquet", "yellow/2018/c.parquet",
             "Yellow/2019/d.parquet", "yellow/20190/e.parquet", None]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = sorted(r[0] for r in select_prefix(df, "yellow/2019").collect())
    assert got == ["yellow/2019/a.parquet", "yellow/20190/e.parquet",
                   "yellow/2019_reprocessed/b.parquet"]
    assert df.where(name_has_prefix(F.col("source_file"), "green")).count() == 0


def test_trip_files_of_different_types_are_read_together(spark):
    root = tempfile.mkdtemp(prefix="tripstats-files-")
    for name, row, kind in (("2019/a", ("2019-03-05 10:00:00", 2), "bigint"), ("2019/b", ("2019-03-05 11:00:00", 1.0), "double"),
                            ("2018/c", ("2018-03-05 11:00:00", 1.0), "double")):
        spark.createDataFrame([row], f"tpep_pickup_datetime string, RatecodeID {kind}").coalesce(1).write.parquet(
            f"{root}/yellow/{name}.parquet")
    rows = read_trip_files(spark, root, "yellow/2019").collect()
    assert sorted((r.tpep_pickup_datetime[11:13], r.RatecodeID) for r in rows) == [("10", 2.0), ("11", 1.0)]
    assert all(r.source_file.startswith("yellow/2019/") for r in rows)
