"""Shared bikes: telemetry cleaning, trips from in-use runs, station
availability and the daily rebalancing score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.contracts import BIKES
from transitlake.functions import parse_instant
from transitlake.functions.calendar import CITY_UTC_OFFSET_HOURS
from transitlake.operators.cleaning import (
    REJECT, Copies, add_lineage, first_failure, invalid_coordinates, flag_first_copy, missing_any,
    passed, rejected)
from transitlake.operators.sequences import with_neighbours, with_running_counts

RAW_COLUMNS = (*BIKES.payload, "_file", "_pos")
SILVER_COLUMNS = ("bike_id", "station_id", "status", "lat", "lon", "battery_pct",
                  "lock_status", "timestamp", "_processed_at", "_source", "data")
INSTANT = "_instant"
# A docked bike reports every two hours, so a report stays current that long.
HEARTBEAT_HOURS = 2
# Bikes below this charge are due for a battery change.
LOW_BATTERY_PCT = 20


def tag_bikes(raw: DataFrame, copies: Copies = flag_first_copy) -> DataFrame:
    """Tag raw telemetry with its first failed rule.

    Order: missing bike, status or time; unparsable time; repeat of an
    earlier reading of the same bike and instant; missing or out-of-range
    coordinates.

    ``copies`` may replace the keep-first rule's search where less than a flag on
    every row is needed.
    """
    df = raw.withColumn(INSTANT, parse_instant("timestamp"))
    missing = missing_any(df, BIKES.required)
    bad_time = F.col(INSTANT).isNull()
    df = copies(df, ["bike_id", INSTANT], ~missing & ~bad_time)
    return df.withColumn(REJECT, first_failure([
        ("missing_required", missing),
        ("bad_timestamp", bad_time),
        ("duplicate", ~F.col("_first")),
        ("bad_coordinates", invalid_coordinates(require=True)),
    ]))


def silver_from_tagged(tagged: DataFrame, processed_at: datetime) -> DataFrame:
    df = passed(tagged).withColumn("timestamp", F.col(INSTANT))
    df = add_lineage(df, BIKES.source, processed_at)
    return df.withColumn("data", F.to_date("timestamp")).select(*SILVER_COLUMNS)


def quarantine_from_tagged(tagged: DataFrame) -> DataFrame:
    return rejected(tagged, RAW_COLUMNS)


def clean_bikes(raw: DataFrame, processed_at: datetime) -> DataFrame:
    """Bronze bike telemetry to Silver rows."""
    return silver_from_tagged(tag_bikes(raw), processed_at)


def minutes_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def _day(ts: str = "timestamp") -> F.Column:
    return F.to_date(ts)


def bike_trips(silver: DataFrame) -> DataFrame:
    """One row per maximal run of consecutive 'in_use' readings of a bike.

    The run starts at its first reading; it ends at the first reading after
    it (null while the ride is open).  Origin and destination are the
    stations of the readings just before and just after the run.  Each
    reading learns its neighbours per (bike, day); the k-th run start of a
    bike then pairs with its k-th run end by an equi-join, and the readings
    of a run are the difference of the bike's running in-use counts.
    """
    in_use = F.lower(F.col("status")) == "in_use"
    d = with_neighbours(silver.select("bike_id", "timestamp", "station_id",
                                      in_use.alias("_in_use")),
                        "bike_id", ["timestamp"], ["station_id", "_in_use"], _day())
    starts = F.col("_in_use") & ~F.coalesce(F.col("_prev._in_use"), F.lit(False))
    ends = F.col("_in_use") & ~F.coalesce(F.col("_next._in_use"), F.lit(False))
    d = with_running_counts(d, "bike_id", ["timestamp"],
                            {"_n_start": starts, "_n_end": ends, "_n_use": F.col("_in_use")})
    first = d.filter(starts).select(
        "bike_id", F.col("_n_start").alias("_run"), F.col("timestamp").alias("inicio_ts"),
        F.col("_prev.station_id").alias("estacao_origem"), F.col("_n_use").alias("_use0"))
    last = d.filter(ends).select(
        "bike_id", F.col("_n_end").alias("_run"), F.col("_next.timestamp").alias("fim_ts"),
        F.col("_next.station_id").alias("estacao_destino"), F.col("_n_use").alias("_use1"))
    runs = first.join(last, ["bike_id", "_run"])
    return runs.select("bike_id", "inicio_ts", "fim_ts", "estacao_origem", "estacao_destino",
                       minutes_between(F.col("inicio_ts"), F.col("fim_ts")).alias("duracao_min"),
                       (F.col("_use1") - F.col("_use0") + 1).alias("leituras"))


def docked_hours(silver: DataFrame) -> DataFrame:
    """Where each available bike stands at the end of every UTC hour.

    Returns ``bike_id``, ``station_id``, ``hour_ts`` and ``battery_pct``.  A bike
    stands at station s in hour h (end e = h + 1 h) when its latest reading
    before e says 'available' at s and is at most two hours older than e.
    Each reading is current for the hour ends in
    (ts, min(next reading, ts + 2 h)], at most two of them, so the expansion
    is bounded per reading, and a bike and hour have one row at most.  The next
    reading is found per (bike, day) and stitched across days.
    """
    d = with_neighbours(silver.select("bike_id", "station_id", "status", "battery_pct",
                                      "timestamp"),
                        "bike_id", ["timestamp"], [], _day())
    return hours_covered(d.withColumn("_next", F.col("_next.timestamp")),
                         silver.select(F.date_trunc("hour", F.max("timestamp"))).scalar())


def hours_covered(readings: DataFrame, last_hour: Column) -> DataFrame:
    """The hours, up to ``last_hour``, for which an available bike's reading is current.

    ``_next`` is the time of the bike's next reading, null after its last one.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    df = readings.filter((F.lower("status") == "available") & F.col("station_id").isNotNull())
    first_hour = F.date_trunc("hour", "timestamp")
    hours = F.sequence(first_hour, first_hour + F.expr(f"INTERVAL {HEARTBEAT_HOURS - 1} HOURS"),
                       one_hour)
    end = F.col("hour_ts") + one_hour
    current = ((end > F.col("timestamp"))
               & (end <= F.col("timestamp") + F.expr(f"INTERVAL {HEARTBEAT_HOURS} HOURS"))
               & (F.col("_next").isNull() | (end <= F.col("_next")))
               & (F.col("hour_ts") <= last_hour))
    return (df.withColumn("hour_ts", F.explode(hours)).filter(current)
            .select("bike_id", "station_id", "hour_ts", "battery_pct"))


def station_availability(silver: DataFrame) -> DataFrame:
    """Available bikes per station and UTC hour, carrying reports forward."""
    return count_available(docked_hours(silver))


def count_available(docked: DataFrame) -> DataFrame:
    return (docked.groupBy("station_id", "hour_ts")
            .agg(F.count(F.lit(1)).alias("bicicletas_disponiveis")))


def low_battery_stations(silver: DataFrame, below_pct: int = LOW_BATTERY_PCT) -> DataFrame:
    """Available bikes with a low battery per station and UTC hour.

    The reading that places a bike at the station also gives its battery; an
    unknown battery is not low.
    """
    return (docked_hours(silver).filter(F.col("battery_pct") < below_pct)
            .groupBy("station_id", "hour_ts")
            .agg(F.count(F.lit(1)).alias("bicicletas_bateria_baixa"),
                 F.min("battery_pct").alias("bateria_minima")))


def rebalancing_score(trips: DataFrame) -> DataFrame:
    """Net outflow per station and day: (departures - arrivals) / movements."""
    departures = trips.filter(F.col("estacao_origem").isNotNull()).select(
        F.col("estacao_origem").alias("station_id"), F.to_date("inicio_ts").alias("data"),
        F.lit(1).alias("_p"), F.lit(0).alias("_c"))
    arrivals = trips.filter(F.col("estacao_destino").isNotNull() & F.col("fim_ts").isNotNull()) \
        .select(F.col("estacao_destino").alias("station_id"), F.to_date("fim_ts").alias("data"),
                F.lit(0).alias("_p"), F.lit(1).alias("_c"))
    moves = (departures.unionByName(arrivals)
             .groupBy("station_id", "data")
             .agg(F.sum("_p").cast("bigint").alias("partidas"),
                  F.sum("_c").cast("bigint").alias("chegadas")))
    total = F.col("partidas") + F.col("chegadas")
    return (moves.filter(total > 0)
            .withColumn("score", (F.col("partidas") - F.col("chegadas")) / total))


def stock_plan(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at the start of a local day.

    The balance of a station is its departures less its arrivals so far that
    day, movements of one instant taken together.  The highest balance is the
    number of bikes that must stand there in the morning, the lowest one (with
    its sign changed) the number of free docks.  Where both together exceed the
    station's docks, no starting stock lasts the day.  A day's instants of one
    station are the largest group that a task sorts.
    """
    moves = [trips.select(F.col(station).alias("station_id"), F.col(at).alias("_at"),
                          F.lit(change).alias("_change"))
             for station, at, change in (("estacao_origem", "inicio_ts", 1),
                                         ("estacao_destino", "fim_ts", -1))]
    offset = F.make_interval(hours=F.lit(CITY_UTC_OFFSET_HOURS))
    instants = (moves[0].unionByName(moves[1]).dropna(subset=["station_id", "_at"])
                .withColumn("data", F.to_date(F.col("_at") + offset))
                .groupBy("station_id", "data", "_at").agg(F.sum("_change").alias("_change")))
    so_far = Window.partitionBy("station_id", "data").orderBy("_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    plan = (instants.withColumn("_balance", F.sum("_change").over(so_far))
            .groupBy("station_id", "data")
            .agg(F.greatest(F.max("_balance"), F.lit(0)).cast("bigint").alias("bicicletas_necessarias"),
                 F.greatest(-F.min("_balance"), F.lit(0)).cast("bigint").alias("vagas_necessarias")))
    docks = stops.select(F.col("stop_id").alias("station_id"), F.col("docks").alias("docas"))
    return plan.join(docks, "station_id", "left").withColumn(
        "reposicao_no_dia",
        F.col("bicicletas_necessarias") + F.col("vagas_necessarias") > F.col("docas"))
