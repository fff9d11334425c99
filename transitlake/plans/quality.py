"""Quality jobs: declared checks, relationships, completeness, and the
operational findings that decide what a run must process."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import quality
from transitlake.plans.layers import Layers
from transitlake.plans.marts import DEMAND_TABLE, KPI_TABLE

# Default period checked for missing Bronze partitions (UTC, half-open).
PARTITIONS_START = datetime(2026, 3, 16, tzinfo=timezone.utc)
PARTITIONS_END = datetime(2026, 4, 13, tzinfo=timezone.utc)



def check_models(layers: Layers, kpi: DataFrame | None = None,
                 demand: DataFrame | None = None) -> DataFrame:
    """The 26 declared checks over staging and the two marts."""
    return quality.run_checks({
        "stg_gps_onibus": layers.gps_staging,
        "stg_catracas": layers.taps_staging,
        KPI_TABLE: kpi if kpi is not None else layers.kpi,
        DEMAND_TABLE: demand if demand is not None else layers.demand,
    })


def model_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the 26 declared checks and report each result."""
    return check_models(Layers(spark, tables_dir, stage=("gps_silver", "taps_silver")))


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan counts for the main fact-to-registry relationships."""
    layers = Layers(spark, tables_dir, stage=("trips_silver",))
    vehicles, stops = layers.raw("vehicles"), layers.raw("stops")
    trips = layers.trips_silver
    checks = [
        (layers.gps_staging, "vehicle_id", vehicles, "vehicle_id",
         "gps_staging.vehicle_id", "vehicles.vehicle_id"),
        (layers.taps_staging, "station_id", stops, "stop_id",
         "taps_staging.station_id", "stops.stop_id"),
        (layers.bikes_silver, "station_id", stops, "stop_id",
         "bikes_silver.station_id", "stops.stop_id"),
        (trips, "origin_stop_id", stops, "stop_id",
         "trips_upsert_silver.origin_stop_id", "stops.stop_id"),
        (trips, "dest_stop_id", stops, "stop_id",
         "trips_upsert_silver.dest_stop_id", "stops.stop_id"),
        (trips.filter(F.col("modal") == "onibus"), "vehicle_id", vehicles, "vehicle_id",
         "trips_upsert_silver.vehicle_id", "vehicles.vehicle_id"),
        (layers.raw("timetable"), "origin_stop_id", stops, "stop_id",
         "timetable.origin_stop_id", "stops.stop_id"),
    ]
    parts = [quality.relationship_check(*c) for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null share of every column of both Gold marts."""
    layers = Layers(spark, tables_dir)
    return quality.completeness(layers.kpi, KPI_TABLE).unionByName(
        quality.completeness(layers.demand, DEMAND_TABLE))


def missing_bronze_partitions(spark: SparkSession, tables_dir: str,
                              start: datetime = PARTITIONS_START,
                              end: datetime = PARTITIONS_END) -> DataFrame:
    """Expected Bronze hours (GPS) and days (taps) that received no file."""
    layers = Layers(spark, tables_dir)
    return quality.missing_partitions({
        "gps_onibus": (layers.raw("bus_positions"), "hour"),
        "catracas": (layers.raw("turnstile_taps"), "day"),
    }, start, end)


def late_arrival_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event dates with rows that landed in a later day's Bronze folder."""
    layers = Layers(spark, tables_dir)
    return quality.late_arrivals({
        "gps_onibus": layers.raw("bus_positions"),
        "catracas": layers.raw("turnstile_taps"),
        "bikes_iot": layers.raw("bike_telemetry"),
    })
