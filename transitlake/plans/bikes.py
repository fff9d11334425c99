"""Shared-bike jobs: trips, station availability and rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import bikes
from transitlake.plans.bike_days import BikeHistory
from transitlake.plans.layers import Layers
from transitlake.session import fresh_dir
from transitlake.sources.silver import read_partitioned, write_partitioned


def bike_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike rides from runs of in-use telemetry."""
    return Layers(spark, tables_dir, stage=("bikes_silver",)).bike_trips


def bike_station_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available bikes per station and hour."""
    return bikes.station_availability(Layers(spark, tables_dir, stage=("bikes_silver",)).bikes_silver)


def bike_low_battery_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docked bikes due for a battery change per station and hour."""
    return bikes.low_battery_stations(Layers(spark, tables_dir, stage=("bikes_silver",)).bikes_silver)


def bike_rebalancing_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net outflow score per bike station."""
    return bikes.rebalancing_score(Layers(spark, tables_dir, stage=("bikes_silver",)).bike_trips)


def bike_stock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks each station needs in the morning to serve the day's rides."""
    layers = Layers(spark, tables_dir, stage=("bikes_silver",))
    return bikes.stock_plan(layers.bike_trips, layers.raw("stops"))


def bike_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bike rides and station availability day by day; one row per date."""
    layers = Layers(spark, tables_dir)
    area = fresh_dir(spark, "bike_daily_load")
    clean = layers.bikes_silver
    write_partitioned(clean, f"{area}/silver")
    silver = read_partitioned(spark, f"{area}/silver", clean.schema, clean.columns)
    history = BikeHistory(spark, f"{area}/gold")
    days = [r.data for r in silver.select("data").distinct().orderBy("data").collect()]
    for day in days:
        history.load(silver, day)
    return history.report(silver)
