"""Queries over the test tables compared with their plain-SQL statements in DuckDB.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from comparing import assert_same_rows, data_root, duck_for
from tripstats.plans import analytics, day_summary, duckdb_sql, flows, ingest, loads, quality, reports, steps
from tripstats.services import FHV, GREEN, YELLOW
from tripstats.streaming import jobs as streaming
from tripstats.streaming import silence

CASES = {
    "yellow_ingest": (lambda s, d: ingest.service_trips(s, d, YELLOW),
                      duckdb_sql.YELLOW_TRIPDATA_SQL),
    "green_ingest": (lambda s, d: ingest.service_trips(s, d, GREEN), duckdb_sql.GREEN_TRIPDATA_SQL),
    "fhv_ingest": (lambda s, d: ingest.service_trips(s, d, FHV), duckdb_sql.FHV_TRIPDATA_SQL),
    "combined": (ingest.combined_trips, duckdb_sql.COMBINED_TRIP_LABELS_SQL),
    "season_counts": (reports.run_season_counts_stored, reports.SEASON_COUNTS_STORED_SQL),
    "period_counts_normalized": (reports.run_pickup_period_counts_normalized,
                                 reports.PICKUP_PERIOD_COUNTS_NORMALIZED_SQL),
    "zone_revenue_totals": (reports.run_zone_revenue_totals, reports.ZONE_REVENUE_TOTALS_SQL),
    "zone_pickup_counts": (reports.run_zone_pickup_counts, reports.ZONE_PICKUP_COUNTS_SQL),
    "borough_rollup": (analytics.run_borough_revenue_rollup, analytics.BOROUGH_REVENUE_ROLLUP_SQL),
    "rolling_7day": (analytics.run_rolling_7day_pickups, analytics.ROLLING_7DAY_PICKUPS_SQL),
    "weekday_hour_matrix": (analytics.run_weekday_hour_pickup_matrix,
                            analytics.WEEKDAY_HOUR_PICKUP_MATRIX_SQL),
    "tip_rate": (analytics.run_tip_rate_by_period_and_weekday,
                 analytics.TIP_RATE_BY_PERIOD_AND_WEEKDAY_SQL),
    "anomalies": (analytics.run_daily_volume_anomalies, analytics.DAILY_VOLUME_ANOMALIES_SQL),
    "rate_code_modes": (steps.run_rate_code_mode_per_file, steps.RATE_CODE_MODE_PER_FILE_SQL),
    "impute": (steps.run_impute_rate_code_per_file, steps.IMPUTE_RATE_CODE_PER_FILE_SQL),
    "dedup_global": (steps.run_dedup_trips_global, steps.DEDUP_TRIPS_GLOBAL_SQL),
    "drop_incomplete": (steps.run_drop_incomplete_trips, steps.DROP_INCOMPLETE_TRIPS_SQL),
    "quality_profile": (quality.run_raw_file_quality_profile,
                        quality.RAW_FILE_QUALITY_PROFILE_SQL),
    "cross_file": (quality.run_cross_file_repeated_trips, quality.CROSS_FILE_REPEATED_TRIPS_SQL),
    "late_rows": (quality.run_late_rows_per_file, quality.LATE_ROWS_PER_FILE_SQL),
    "late_arrivals": (quality.run_late_arrival_counts, quality.LATE_ARRIVAL_COUNTS_SQL),
    "fhv_bases": (quality.run_fhv_base_trip_counts, quality.FHV_BASE_TRIP_COUNTS_SQL),
    "zone_validation": (quality.run_zone_lookup_validation, quality.ZONE_LOOKUP_VALIDATION_SQL),
    "unmatched": (quality.run_unmatched_pickup_locations, quality.UNMATCHED_PICKUP_LOCATIONS_SQL),
    "quarantine": (loads.run_quarantine_invalid_metered_trips,
                   loads.QUARANTINE_INVALID_METERED_TRIPS_SQL),
    "components": (flows.run_zone_flow_connected_components,
                   flows.ZONE_FLOW_CONNECTED_COMPONENTS_SQL),
    "top_zone_per_service": (analytics.run_top_pickup_zone_per_service,
                             analytics.TOP_PICKUP_ZONE_PER_SERVICE_SQL),
    "fhv_base_months": (analytics.run_fhv_base_monthly_activity,
                        analytics.FHV_BASE_MONTHLY_ACTIVITY_SQL),
    "zone_days": (day_summary.run_refresh_zone_day_summary, day_summary.ZONE_DAY_SUMMARY_SQL),
    "stream_windows": (streaming.run_streaming_pickups_per_15min_window,
                       streaming.STREAMING_PICKUPS_PER_15MIN_WINDOW_SQL),
    "silent_locations": (silence.run_silent_location_alerts, silence.SILENT_LOCATION_ALERTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    build, sql = CASES[name]
    assert_same_rows(build(spark, data_dir), duck_for(data_dir), sql)
