"""Weather staging and its relation to metro demand and bus delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.calendar import CITY_UTC_OFFSET_HOURS
from transitlake.operators.weather import precipitation_impact
from transitlake.plans.layers import Layers


def weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per UTC hour with mean precipitation."""
    return Layers(spark, tables_dir).weather_hourly


def demand_by_utc_hour(demand: DataFrame) -> DataFrame:
    """Taps of all stations per UTC hour, from the hourly demand mart."""
    hour_ts = F.col("data").cast("timestamp") + F.make_dt_interval(hours=F.col("hora_do_dia"))
    return demand.groupBy(hour_ts.alias("hour_ts")).agg(
        F.sum("total_validacoes").alias("demanda"))


def delay_by_utc_hour(trip_delays: DataFrame) -> DataFrame:
    """Mean bus delay per UTC hour of departure (departures are city clock)."""
    utc = F.col("departure_ts") + F.make_dt_interval(hours=F.lit(-CITY_UTC_OFFSET_HOURS))
    return (trip_delays.filter(F.col("delay_minutes").isNotNull())
            .groupBy(F.date_trunc("hour", utc.cast("timestamp")).alias("hour_ts"))
            .agg(F.avg("delay_minutes").alias("atraso")))


def weather_demand_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly precipitation with metro demand."""
    layers = Layers(spark, tables_dir)
    return precipitation_impact(demand_by_utc_hour(layers.demand), "demanda",
                                layers.weather_hourly)


def weather_delay_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly precipitation with mean bus delay."""
    layers = Layers(spark, tables_dir)
    delays = layers.trip_delays.filter(F.col("modal") == "onibus")
    return precipitation_impact(delay_by_utc_hour(delays), "atraso", layers.weather_hourly)


def bike_starts_by_utc_hour(bike_trips: DataFrame) -> DataFrame:
    """Bike trips started per UTC hour, for hours with at least one start."""
    return bike_trips.groupBy(F.date_trunc("hour", "inicio_ts").alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("partidas"))


def bus_travel_time_by_utc_hour(silver_trips: DataFrame) -> DataFrame:
    """Mean bus trip duration (minutes, from the trip times) per UTC hour of
    departure, over trips whose arrival is not before their departure."""
    utc = F.col("departure_ts") + F.make_dt_interval(hours=F.lit(-CITY_UTC_OFFSET_HOURS))
    minutes = F.timestamp_diff("MICROSECOND", F.col("departure_ts"), F.col("arrival_ts")) \
        / F.lit(60_000_000.0)
    return (silver_trips
            .filter((F.col("modal") == "onibus") & F.col("departure_ts").isNotNull()
                    & F.col("arrival_ts").isNotNull()
                    & (F.col("arrival_ts") >= F.col("departure_ts")))
            .groupBy(F.date_trunc("hour", utc.cast("timestamp")).alias("hour_ts"))
            .agg(F.avg(minutes).alias("duracao")))


def weather_bike_demand_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly precipitation with bike trips started."""
    layers = Layers(spark, tables_dir)
    return precipitation_impact(bike_starts_by_utc_hour(layers.bike_trips), "partidas",
                                layers.weather_hourly)


def weather_travel_time_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly precipitation with mean bus trip duration."""
    layers = Layers(spark, tables_dir)
    return precipitation_impact(bus_travel_time_by_utc_hour(layers.trips_silver), "duracao",
                                layers.weather_hourly)
