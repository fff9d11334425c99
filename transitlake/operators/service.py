"""Bus service against the timetable: departures run, punctuality at stops,
and the departures that the measured load asks for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import day_type, parse_instant, percent
from transitlake.functions.calendar import CITY_UTC_OFFSET_HOURS
from transitlake.operators.trips import ON_TIME_MINUTES


def service_delivery(schedule_delays: DataFrame, timetable: DataFrame, start: date, end: date
                     ) -> DataFrame:
    """Share of the published departures that were run, per line and day.

    ``schedule_delays`` has the ``line_id`` and ``scheduled_ts`` of bus trips.
    Every date from ``start`` to ``end`` (inclusive) has a row for every line
    that the timetable runs on its day type, with 0 where no trip ran.
    """
    published = timetable.groupBy("day_type", "line_id").agg(
        F.count_distinct("departure_time").alias("programadas"))
    days = timetable.sparkSession.range(1).select(F.explode(
        F.sequence(F.lit(start), F.lit(end))).alias("data"))
    run = (schedule_delays.filter(F.to_date("scheduled_ts").between(start, end))
           .groupBy(F.to_date("scheduled_ts").alias("data"), "line_id")
           .agg(F.count_distinct("scheduled_ts").alias("_run")))
    return (days.withColumn("day_type", day_type("data")).join(published, "day_type")
            .join(run, ["data", "line_id"], "left")
            .withColumn("realizadas", F.coalesce("_run", F.lit(0)))
            .select("data", "line_id", "programadas", "realizadas",
                    percent("realizadas", "programadas").alias("cumprimento_pct")))


def stop_calls(stg_gps: DataFrame, reading_stops: DataFrame) -> DataFrame:
    """One row per bus call at a stop, with its delay in minutes.

    ``reading_stops`` tells the stop that a GPS reading was sent from; its last
    entry for a vehicle and instant counts.  A bus waiting at a stop sends
    several readings, of which the earliest is the arrival.
    """
    logged = (reading_stops.withColumn("event_ts", parse_instant("timestamp"))
              .filter(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
              .groupBy("vehicle_id", "event_ts")
              .agg(F.max(F.struct("_file", "_pos", "stop_id", "scheduled_ts")).alias("_last"))
              .select("vehicle_id", "event_ts", "_last.stop_id", "_last.scheduled_ts")
              .filter(F.col("stop_id").isNotNull() & F.col("scheduled_ts").isNotNull()))
    calls = (stg_gps.select("vehicle_id", "event_ts", "line_id")
             .join(logged, ["vehicle_id", "event_ts"])
             .groupBy("vehicle_id", "stop_id", "scheduled_ts")
             .agg(F.min(F.struct("event_ts", "line_id")).alias("_first")))
    arrival = (F.col("_first.event_ts").cast("timestamp_ntz")
               + F.make_dt_interval(hours=F.lit(CITY_UTC_OFFSET_HOURS)))
    return calls.select("vehicle_id", "stop_id", "scheduled_ts", "_first.line_id", (
        F.timestamp_diff("MICROSECOND", F.col("scheduled_ts"), arrival) / F.lit(60_000_000.0))
        .alias("delay_minutes"))


def stop_punctuality(calls: DataFrame) -> DataFrame:
    """Calls, mean delay and share on time per line and stop; early is on time."""
    return (calls.groupBy("line_id", "stop_id")
            .agg(F.count(F.lit(1)).alias("passagens"),
                 F.avg("delay_minutes").alias("atraso_medio_min"),
                 F.count_if(F.col("delay_minutes") <= ON_TIME_MINUTES).alias("_on_time"))
            .select("line_id", "stop_id", "passagens", "atraso_medio_min",
                    percent("_on_time", "passagens").alias("otp_pct")))


def fleet_sizing(silver_trips_df: DataFrame, passenger_counts: DataFrame, vehicles: DataFrame,
                 timetable: DataFrame) -> DataFrame:
    """Departures that each line needs per day type and hour, beside those published.

    The load factor of the measured trips (most riders on board over the
    capacity of the bus) scales the published departures.  A trip is measured
    when its last count is valid and the capacity of its bus is known.
    """
    loads = (passenger_counts.groupBy("trip_id")
             .agg(F.max(F.struct("_file", "_pos", "max_load")).alias("_last"))
             .select("trip_id", F.col("_last.max_load").alias("_load")).filter("_load >= 0"))
    buses = vehicles.filter("capacidade > 0").select("vehicle_id", "capacidade")
    measured = (silver_trips_df
                .filter((F.col("modal") == "onibus") & F.col("line_id").isNotNull()
                        & F.col("departure_ts").isNotNull())
                .select("trip_id", "vehicle_id", "line_id",
                        day_type(F.to_date("departure_ts")).alias("day_type"),
                        F.hour("departure_ts").alias("hora_local"))
                .join(loads, "trip_id").join(buses, "vehicle_id")
                .groupBy("line_id", "day_type", "hora_local")
                .agg(F.count(F.lit(1)).alias("_trips"), F.sum("_load").alias("_load"),
                     F.sum("capacidade").alias("_room")))
    published = (timetable.groupBy("line_id", "day_type", F.substring_index("departure_time", ":", 1)
                                   .cast("int").alias("hora_local"))
                 .agg(F.count(F.lit(1)).alias("partidas")))
    # Whole numbers throughout, so that an exact fit is not rounded up.
    needed = F.expr("(partidas * _load + _room - 1) div _room")
    return (published.join(measured, ["line_id", "day_type", "hora_local"], "left")
            .select("line_id", "day_type", "hora_local", "partidas",
                    F.coalesce("_trips", F.lit(0)).alias("viagens_medidas"),
                    percent("_load", "_room").alias("lotacao_pct"),
                    needed.alias("partidas_necessarias")))
