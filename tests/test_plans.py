"""Physical plan shape: pushdown, pruning, broadcast of the zone lookup, bounded
top-k, shared dedup shuffle, and no Python in the row path."""

from __future__ import annotations

import pytest

from tripstats.plans import analytics, ingest, quality, reports, steps
from tripstats.services import YELLOW


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The adaptive plan after the frame itself has run."""
    df.collect()
    return _plan(df)


def test_prefix_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(ingest.service_trips(spark, tiny_dir, YELLOW))
    assert "StringStartsWith(source_file,yellow/2019)" in plan


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(steps.run_label_weekday(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in scan


def test_zone_lookup_is_broadcast(spark, tiny_dir):
    plan = _plan(reports.run_zone_revenue_totals(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_one_is_a_bounded_take_not_a_sort(spark, tiny_dir):
    plan = _plan(reports.run_top_season_stored(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan


def test_rate_code_mode_and_rows_share_one_dedup_shuffle(spark, tiny_dir):
    plan = _final_plan(ingest.service_trips(spark, tiny_dir, YELLOW))
    assert "ReusedExchange" in plan


def test_mode_join_is_dropped_when_rate_code_is_not_read(spark, tiny_dir):
    plan = _plan(reports.run_top_season_stored(spark, tiny_dir))
    assert "mode(" not in plan


def test_first_rows_per_file_are_limited_before_the_shuffle(spark, tiny_dir):
    plan = _plan(steps.run_preview_first_trips(spark, tiny_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [
    ingest.run_conform_green, reports.run_top_pickup_zone_all_services,
    analytics.run_rolling_7day_pickups, analytics.run_borough_revenue_rollup,
    quality.run_raw_file_quality_profile, quality.run_cross_file_repeated_trips,
])
def test_no_python_in_the_row_path(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cross_file_repeats_shuffle_rows_once(spark, tiny_dir):
    from tripstats.services import YELLOW as Y
    from tripstats.sources.raw import read_raw_trips

    plan = _plan(quality.cross_file_repeats(read_raw_trips(spark, tiny_dir, Y), Y))
    # one exchange by row content (after a map-side merge), one small one by file
    assert plan.count("Exchange hashpartitioning") == 2 and "Window" not in plan
