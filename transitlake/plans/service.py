"""Jobs for planning and judging the service: speed, punctuality at stops,
departures run and needed, and journeys across modes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import fleet, journeys, service, telemetry, trips
from transitlake.plans.layers import CALENDAR_END, CALENDAR_START, Layers


def line_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and slow-end bus speed per line and local hour."""
    return fleet.line_speed_profile(Layers(spark, tables_dir).gps_staging)


def stop_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay of buses at their stops, per line and stop."""
    layers = Layers(spark, tables_dir)
    return service.stop_punctuality(service.stop_calls(layers.gps_staging,
                                                       layers.raw("reading_stops")))


def service_delivery(spark: SparkSession, tables_dir: str, start: date = CALENDAR_START,
                     end: date = CALENDAR_END) -> DataFrame:
    """Share of the published bus departures that were run, per line and day."""
    layers = Layers(spark, tables_dir)
    timetable = layers.raw("timetable")
    return service.service_delivery(trips.trip_schedule_delay(layers.trips_silver, timetable),
                                    timetable, start, end)


def fleet_sizing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus departures needed for the measured load, beside those published."""
    layers = Layers(spark, tables_dir)
    return service.fleet_sizing(layers.trips_silver, layers.raw("passenger_counts"),
                                layers.raw("vehicles"), layers.raw("timetable"))


def multimodal_journeys(spark: SparkSession, tables_dir: str,
                        transfer_minutes: int = journeys.TRANSFER_MINUTES) -> DataFrame:
    """Door-to-door journeys of every card with their transfers."""
    layers = Layers(spark, tables_dir, stage=("trips_silver",))
    return journeys.multimodal_journeys(layers.trips_silver, transfer_minutes)


def bus_trip_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and crowding of every bus trip from the GPS readings sent on the way."""
    layers = Layers(spark, tables_dir)
    return telemetry.bus_trip_telemetry(layers.trips_silver, layers.gps_staging)
