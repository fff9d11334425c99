"""Every runnable job by name, for the command line and for scheduling.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitlake.plans import bikes, cleaning, lake, marts, quality, runs, service, trips, weather

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Bronze to Silver and run counters
    "gps_silver": cleaning.gps_silver,
    "taps_silver": cleaning.taps_silver,
    "bikes_silver": cleaning.bikes_silver,
    "trips_upsert_silver": trips.trips_upsert_silver,
    "trips_daily_load": trips.trips_daily_load,
    "city_lake_build": lake.city_lake_build,
    "city_lake_nightly_update": lake.city_lake_nightly_update,
    "gps_quarantine": cleaning.gps_quarantine,
    "taps_quarantine": cleaning.taps_quarantine,
    "cleaning_run_metrics": cleaning.cleaning_run_metrics,
    "cleaning_quality_rate": cleaning.cleaning_quality_rate,
    "source_reject_alerts": cleaning.source_reject_alerts,
    "gps_negative_speed_policy": cleaning.gps_negative_speed_policy,
    "silver_table_preview": cleaning.silver_table_preview,
    "weather_hourly": weather.weather_hourly,
    # Staging and Gold marts
    "gps_staging": marts.gps_staging,
    "taps_staging": marts.taps_staging,
    "vehicle_day_stats": marts.vehicle_day_stats,
    "daily_line_kpi": marts.daily_line_kpi,
    "passengers_by_hour": marts.passengers_by_hour,
    "hourly_station_demand": marts.hourly_station_demand,
    # Reports and facts
    "demand_by_period": marts.demand_by_period,
    "otp_class_distribution": marts.otp_class_distribution,
    "top_otp_line_days": marts.top_otp_line_days,
    "station_hour_unique_cards": marts.station_hour_unique_cards,
    "line_day_excluded_outliers": marts.line_day_excluded_outliers,
    "line_hour_occupancy": marts.line_hour_occupancy,
    "hourly_vehicle_positions": marts.hourly_vehicle_positions,
    "demand_heatmap": marts.demand_heatmap,
    "metro_riders_by_period": marts.metro_riders_by_period,
    "station_demand_forecast": marts.station_demand_forecast,
    "metro_journeys_od": marts.metro_journeys_od,
    "trip_schedule_delay": trips.trip_schedule_delay,
    "daily_trip_otp": trips.daily_trip_otp,
    "line_headway": trips.line_headway,
    "daily_trip_counts": trips.daily_trip_counts,
    "daily_revenue": trips.daily_revenue,
    "intermodal_card_usage": trips.intermodal_card_usage,
    "line_hour_demand_history": trips.line_hour_demand_history,
    "worst_otp_lines": trips.worst_otp_lines,
    "monthly_regulatory_report": trips.monthly_regulatory_report,
    "bike_trips": bikes.bike_trips,
    "bike_station_availability": bikes.bike_station_availability,
    "bike_rebalancing_score": bikes.bike_rebalancing_score,
    "bike_stock_plan": bikes.bike_stock_plan,
    "bike_daily_load": bikes.bike_daily_load,
    "bike_low_battery_stations": bikes.bike_low_battery_stations,
    "line_speed_profile": service.line_speed_profile,
    "stop_punctuality": service.stop_punctuality,
    "service_delivery": service.service_delivery,
    "fleet_sizing_plan": service.fleet_sizing_plan,
    "multimodal_journeys": service.multimodal_journeys,
    "bus_trip_telemetry": service.bus_trip_telemetry,
    "weather_demand_impact": weather.weather_demand_impact,
    "weather_delay_impact": weather.weather_delay_impact,
    "weather_bike_demand_impact": weather.weather_bike_demand_impact,
    "weather_travel_time_impact": weather.weather_travel_time_impact,
    # Dimensions
    "fleet_status_dimension": trips.fleet_status_dimension,
    "stop_dimension": trips.stop_dimension,
    "calendar_dimension": trips.calendar_dimension,
    "enriched_trips": trips.enriched_trips,
    # Quality
    "model_checks": quality.model_checks,
    "referential_integrity": quality.referential_integrity,
    "gold_completeness": quality.gold_completeness,
    "missing_bronze_partitions": quality.missing_bronze_partitions,
    "late_arrival_dates": quality.late_arrival_dates,
    # Whole runs, landing and export
    "nightly_full_run": runs.nightly_full_run,
    "nightly_previous_day_run": runs.nightly_previous_day_run,
    "reprocess_silver_dates": runs.reprocess_silver_dates,
    "gated_gold_publish": runs.gated_gold_publish,
    "gold_table_catalog": runs.gold_table_catalog,
    "land_gps_bronze": runs.land_gps_bronze,
    "trips_incremental_extract": trips.trips_incremental_extract,
    "pseudonymize_cards": runs.pseudonymize_cards,
}
