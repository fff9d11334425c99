"""The medallion layers derived lazily from a folder of raw tables.

Each property is a DataFrame built from the raw tables by composition, so a
job asking for a mart gets one Catalyst plan from the Parquet scans to the
result: filters and column pruning reach the scans, and nothing is
materialized unless the job writes it.

A job that reads one layer in several branches names it in ``stage``.  Such a
layer is written once as Parquet in the shared checkpoint folder and every
branch reads the files, instead of each branch repeating the scan and the
dedup shuffle.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import bikes, demand, dimensions, fleet, gps, taps, trips, weather
from transitlake.operators.cleaning import run_instant
from transitlake.session import use_utc
from transitlake.sources.staging import stage_table
from transitlake.tables import read_table

# Default span of the calendar dimension: the local days the events cover.
CALENDAR_START = date(2026, 3, 16)
CALENDAR_END = date(2026, 4, 12)


class Layers:
    """Bronze, Silver, staging and Gold views over one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, now: datetime | None = None,
                 stage: tuple[str, ...] = ()):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.now = run_instant(now)
        self.stage = frozenset(stage)

    def _layer(self, name: str, df: DataFrame) -> DataFrame:
        return stage_table(df, name) if name in self.stage else df

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # Silver
    @cached_property
    def gps_tagged(self) -> DataFrame:
        return gps.tag_gps(self.raw("bus_positions"))

    @cached_property
    def gps_silver(self) -> DataFrame:
        silver = gps.silver_from_tagged(self.gps_tagged, self.raw("vehicles"), self.now)
        return self._layer("gps_silver", silver)

    @cached_property
    def taps_tagged(self) -> DataFrame:
        return taps.tag_taps(self.raw("turnstile_taps"))

    @cached_property
    def taps_silver(self) -> DataFrame:
        return self._layer("taps_silver", taps.silver_from_tagged(self.taps_tagged, self.now))

    @cached_property
    def bikes_tagged(self) -> DataFrame:
        return bikes.tag_bikes(self.raw("bike_telemetry"))

    @cached_property
    def bikes_silver(self) -> DataFrame:
        return self._layer("bikes_silver", bikes.silver_from_tagged(self.bikes_tagged, self.now))

    @cached_property
    def trips_tagged(self) -> DataFrame:
        return trips.tag_trips(self.raw("trips"))

    @cached_property
    def trips_silver(self) -> DataFrame:
        return self._layer("trips_silver", trips.silver_trips(self.trips_tagged, self.now))

    # Staging
    @cached_property
    def gps_staging(self) -> DataFrame:
        return gps.stage_gps(self.gps_silver)

    @cached_property
    def taps_staging(self) -> DataFrame:
        return taps.stage_taps(self.taps_silver)

    @cached_property
    def weather_hourly(self) -> DataFrame:
        return weather.weather_hourly(self.raw("weather_readings"))

    # Gold and facts
    @cached_property
    def vehicle_days(self) -> DataFrame:
        return fleet.vehicle_day_stats(self.gps_staging)

    @cached_property
    def kpi(self) -> DataFrame:
        return fleet.daily_line_kpi(self.vehicle_days, self.now)

    @cached_property
    def passengers_by_hour(self) -> DataFrame:
        return demand.passengers_by_hour(self.taps_staging)

    @cached_property
    def demand(self) -> DataFrame:
        return demand.hourly_station_demand(self.passengers_by_hour, self.now)

    @cached_property
    def trip_delays(self) -> DataFrame:
        """Every Silver trip with its timetable delay (buses only)."""
        return trips.with_schedule_delay(self.trips_silver, self.raw("timetable"))

    @cached_property
    def trip_otp(self) -> DataFrame:
        return trips.daily_trip_otp(self.trip_delays)

    @cached_property
    def revenue(self) -> DataFrame:
        return trips.daily_revenue(self.taps_staging, self.trips_silver)

    @cached_property
    def bike_trips(self) -> DataFrame:
        return bikes.bike_trips(self.bikes_silver)

    @cached_property
    def stop_dimension(self) -> DataFrame:
        return self._layer("stop_dimension", dimensions.stop_dimension(
            self.raw("stops"), self.trips_silver, self.taps_staging, self.bikes_silver))

    def calendar(self, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
        return dimensions.calendar_dimension(self.raw("holidays"), start, end)
