"""Dimensions: fleet with activity status, stops of all modes, calendar,
and trips enriched with all three."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import weekday_name, weekday_number

# A vehicle is active when it ran a trip within this many days up to the
# reference date, the reference date included.
ACTIVE_WINDOW_DAYS = 7


def fleet_status(vehicles: DataFrame, silver_trips: DataFrame, as_of: date) -> DataFrame:
    """The fleet registry with its last trip date up to ``as_of`` and status."""
    last = (silver_trips.filter(F.col("trip_date") <= F.lit(as_of))
            .filter(F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id").agg(F.max("trip_date").alias("ultima_viagem")))
    since = as_of - timedelta(days=ACTIVE_WINDOW_DAYS - 1)
    active = F.col("ultima_viagem").between(F.lit(since), F.lit(as_of))
    return (vehicles.join(last, "vehicle_id", "left")
            .withColumn("status", F.when(F.coalesce(active, F.lit(False)), "ativo")
                        .otherwise("inativo"))
            .select("vehicle_id", "tipo", "capacidade", "linha_principal", "ultima_viagem",
                    "status"))


def stop_dimension(stops: DataFrame, silver_trips: DataFrame, stg_taps: DataFrame,
                   silver_bikes: DataFrame) -> DataFrame:
    """Every stop id registered or seen in trips, taps or bikes.

    Position comes from the registry when it has both coordinates
    ('cadastro'), else from the mean position of bike readings at that
    station ('observada').  Each source contributes only its distinct ids,
    aggregated before the union.
    """
    def ids(df: DataFrame, col: str) -> DataFrame:
        return df.filter(F.col(col).isNotNull()).select(F.col(col).alias("stop_id")).distinct()

    seen = (ids(stops, "stop_id")
            .unionByName(ids(silver_trips, "origin_stop_id"))
            .unionByName(ids(silver_trips, "dest_stop_id"))
            .unionByName(ids(stg_taps, "station_id"))
            .unionByName(ids(silver_bikes, "station_id"))
            .distinct())
    observed = (silver_bikes.filter(F.col("station_id").isNotNull())
                .groupBy(F.col("station_id").alias("stop_id"))
                .agg(F.avg("lat").alias("_olat"), F.avg("lon").alias("_olon")))
    registry = stops.select("stop_id", "modal", "stop_name", F.col("lat").alias("_rlat"),
                            F.col("lon").alias("_rlon"), F.lit(True).alias("_reg"))
    has_reg = F.col("_rlat").isNotNull() & F.col("_rlon").isNotNull()
    has_obs = F.col("_olat").isNotNull() & F.col("_olon").isNotNull()
    return (seen.join(registry, "stop_id", "left").join(observed, "stop_id", "left")
            .select("stop_id", "modal", "stop_name",
                    F.when(has_reg, F.col("_rlat")).when(has_obs, F.col("_olat")).alias("lat"),
                    F.when(has_reg, F.col("_rlon")).when(has_obs, F.col("_olon")).alias("lon"),
                    F.when(has_reg, "cadastro").when(has_obs, "observada").alias("posicao_origem"),
                    F.coalesce(F.col("_reg"), F.lit(False)).alias("cadastrada")))


def calendar_dimension(holidays: DataFrame, start: date, end: date) -> DataFrame:
    """One row per date in [start, end] with weekday, holiday and peak flags.

    A peak day is a Monday to Friday that is not a holiday.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("data"))
    named = holidays.select(F.col("holiday_date").alias("data"),
                            F.col("name").alias("nome_feriado"))
    dow = weekday_number("data")
    return (days.join(named, "data", "left")
            .select("data", F.year("data").alias("ano"), F.month("data").alias("mes"),
                    F.dayofmonth("data").alias("dia"), dow.alias("dia_da_semana"),
                    weekday_name("data").alias("nome_dia"),
                    F.col("nome_feriado").isNotNull().alias("feriado"), "nome_feriado",
                    (dow.between(1, 5) & F.col("nome_feriado").isNull()).alias("dia_pico")))


def enrich_trips(silver_trips: DataFrame, vehicles: DataFrame, stops_dim: DataFrame,
                 calendar: DataFrame) -> DataFrame:
    """Silver trips with fleet, stop and calendar attributes, one row per trip.

    All dimensions are unique on their join key, so left joins neither add
    nor drop trips.
    """
    fleet = vehicles.select("vehicle_id", F.col("tipo").alias("vehicle_type"),
                            F.col("capacidade").alias("vehicle_capacity"))
    origin = stops_dim.select(F.col("stop_id").alias("origin_stop_id"),
                              F.col("stop_name").alias("origin_name"),
                              F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"))
    dest = stops_dim.select(F.col("stop_id").alias("dest_stop_id"),
                            F.col("stop_name").alias("dest_name"))
    cal = calendar.select(F.col("data").alias("trip_date"), "dia_da_semana", "feriado",
                          "dia_pico")
    return (silver_trips.join(fleet, "vehicle_id", "left")
            .join(origin, "origin_stop_id", "left")
            .join(dest, "dest_stop_id", "left")
            .join(cal, "trip_date", "left")
            .select("trip_id", "modal", "line_id", "trip_date", "departure_ts", "arrival_ts",
                    "duration_min", "fare_paid", "vehicle_id", "vehicle_type", "vehicle_capacity",
                    "origin_stop_id", "origin_name", "origin_lat", "origin_lon", "dest_stop_id",
                    "dest_name", "dia_da_semana", "feriado", "dia_pico"))
