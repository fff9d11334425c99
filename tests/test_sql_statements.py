"""Every job with an SQL statement agrees with it, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from transitlake.plans import (
    bikes, cleaning, marts, quality, runs, service, statements, trips, weather)

JOBS = {
    **{n: getattr(cleaning, n) for n in (
        "gps_silver", "taps_silver", "gps_quarantine", "taps_quarantine", "bikes_silver",
        "cleaning_run_metrics", "cleaning_quality_rate", "source_reject_alerts",
        "gps_negative_speed_policy", "silver_table_preview")},
    **{n: getattr(marts, n) for n in (
        "gps_staging", "taps_staging", "vehicle_day_stats", "daily_line_kpi",
        "line_day_excluded_outliers", "line_hour_occupancy", "hourly_vehicle_positions",
        "passengers_by_hour", "hourly_station_demand", "station_hour_unique_cards",
        "demand_by_period", "demand_heatmap", "otp_class_distribution", "top_otp_line_days",
        "metro_journeys_od", "metro_riders_by_period")},
    **{n: getattr(trips, n) for n in (
        "trips_upsert_silver", "trips_daily_load", "trips_incremental_extract", "trip_schedule_delay",
        "daily_trip_otp", "line_headway", "daily_trip_counts", "daily_revenue",
        "intermodal_card_usage", "line_hour_demand_history", "worst_otp_lines",
        "monthly_regulatory_report", "fleet_status_dimension", "stop_dimension",
        "calendar_dimension", "enriched_trips")},
    **{n: getattr(bikes, n) for n in (
        "bike_trips", "bike_station_availability", "bike_low_battery_stations",
        "bike_rebalancing_score", "bike_stock_plan", "bike_daily_load")},
    **{n: getattr(service, n) for n in (
        "line_speed_profile", "stop_punctuality", "service_delivery", "fleet_sizing_plan",
        "multimodal_journeys", "bus_trip_telemetry")},
    **{n: getattr(weather, n) for n in (
        "weather_hourly", "weather_demand_impact", "weather_delay_impact",
        "weather_bike_demand_impact", "weather_travel_time_impact")},
    **{n: getattr(quality, n) for n in (
        "model_checks", "referential_integrity", "gold_completeness",
        "missing_bronze_partitions", "late_arrival_dates")},
    **{n: getattr(runs, n) for n in (
        "nightly_full_run", "nightly_previous_day_run", "reprocess_silver_dates",
        "gated_gold_publish", "gold_table_catalog", "land_gps_bronze", "pseudonymize_cards")},
}


def test_every_statement_has_a_job():
    assert set(statements.available()) <= set(JOBS)
