"""Trip table: Silver upsert, timetable delay, punctuality and trip facts.

Trip times are local clock times without a zone (``timestamp_ntz``) and
are used as given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.contracts import TRIP_FIELDS, TRIP_MODES, TRIP_RECORD, TRIPS_SOURCE
from transitlake.functions import day_type, percent, weekday_number
from transitlake.operators.cleaning import (
    REJECT, Copies, add_lineage, first_failure, flag_first_copy)

RECORD_COLUMNS = tuple(n for n, _ in TRIP_FIELDS)
SILVER_COLUMNS = (*RECORD_COLUMNS, "arrival_before_departure", "_processed_at", "_source")
SILVER_SCHEMA = T.StructType([
    *TRIP_RECORD.fields, T.StructField("arrival_before_departure", T.BooleanType()),
    T.StructField("_processed_at", T.TimestampType()), T.StructField("_source", T.StringType())])
SUPERSEDED = "superseded"
ON_TIME_MINUTES = 5.0


def tag_trips(extract: DataFrame, copies: Copies = flag_first_copy) -> DataFrame:
    """Tag each extracted row: current version kept or rejected, or superseded.

    The current version of a trip is its last row by (``_file``, ``_pos``);
    earlier rows are ``superseded``.  A current version with a missing
    modal or date, or a modal outside the exact domain, rejects the trip
    with no fallback to older versions.

    ``copies`` may replace the keep-first rule's search where less than a flag on
    every row is needed.
    """
    df = copies(extract, ["trip_id"], F.col("trip_id").isNotNull(), "_current",
                last=True)
    return df.withColumn(REJECT, first_failure([
        ("missing_required", F.col("trip_id").isNull()),
        (SUPERSEDED, ~F.col("_current")),
        ("missing_required", F.col("modal").isNull() | F.col("trip_date").isNull()),
        ("bad_modal", ~F.col("modal").isin(*TRIP_MODES)),
    ]))


def silver_trips(tagged: DataFrame, processed_at: datetime) -> DataFrame:
    """Kept trips with the impossible-time flag and lineage stamps."""
    df = (tagged.filter(F.col(REJECT).isNull())
          .withColumn("arrival_before_departure", F.col("arrival_ts") < F.col("departure_ts")))
    return add_lineage(df, TRIPS_SOURCE, processed_at).select(*SILVER_COLUMNS)


def trip_quarantine(tagged: DataFrame) -> DataFrame:
    """Rejected current versions with their reason (superseded rows are not rejects)."""
    return (tagged.filter(F.col(REJECT).isNotNull() & (F.col(REJECT) != SUPERSEDED))
            .select(*RECORD_COLUMNS, "_file", "_pos", REJECT))


def merge_trips(silver: DataFrame | None, extract: DataFrame, processed_at: datetime) -> DataFrame:
    """Upsert one extract (or several, in order) into the Silver trip table.

    Trips present in the extract are replaced by their current version
    there, or removed when that version is rejected; other Silver trips stay.
    Applying extracts one at a time in landing order gives the same table as
    one merge of all of them.
    """
    tagged = tag_trips(extract)
    fresh = silver_trips(tagged, processed_at)
    if silver is None:
        return fresh
    touched = extract.select("trip_id").distinct()
    kept = silver.join(touched, "trip_id", "left_anti")
    return kept.unionByName(fresh).select(*SILVER_COLUMNS)


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _time_of_day_micros(hhmmss: F.Column) -> F.Column:
    parts = F.split(hhmmss, ":")
    return (parts[0].try_cast("bigint") * 3_600_000_000 + parts[1].try_cast("bigint") * 60_000_000
            + (parts[2].try_cast("double") * 1_000_000).cast("bigint"))


def schedule_tiles(timetable: DataFrame) -> DataFrame:
    """Consecutive departure intervals per line and day type, listed per hour.

    The distinct departures t_0 < t_1 < ... of a line on one day type cut
    the day into [0, t_0), [t_0, t_1), ..., [t_last, 24 h); each interval
    keeps the departures around it (``_s_lo``, ``_s_hi``, in microseconds of
    the day) and is listed under every hour it overlaps.  The result grows
    with the timetable only: at most (2 x departures + 25 x line-day-types).
    """
    deps = (timetable.select("line_id", "day_type",
                             _time_of_day_micros(F.col("departure_time")).alias("_t"))
            .filter(F.col("_t").isNotNull() & (F.col("_t") >= 0) & (F.col("_t") < _DAY_MICROS))
            .distinct())
    w = Window.partitionBy("line_id", "day_type").orderBy("_t")
    nxt = F.lead("_t").over(w)
    intervals = deps.select("line_id", "day_type", F.col("_t").alias("_lo"),
                            F.coalesce(nxt, F.lit(_DAY_MICROS)).alias("_hi"),
                            F.col("_t").alias("_s_lo"), nxt.alias("_s_hi"),
                            (F.row_number().over(w) == 1).alias("_first"))
    head = (intervals.filter("_first")
            .select("line_id", "day_type", F.lit(0).cast("bigint").alias("_lo"),
                    F.col("_s_lo").alias("_hi"), F.lit(None).cast("bigint").alias("_s_lo"),
                    F.col("_s_lo").alias("_s_hi")))
    tiles = intervals.drop("_first").unionByName(head).filter(F.col("_lo") < F.col("_hi"))
    hours = F.sequence((F.col("_lo") / _HOUR_MICROS).cast("int"),
                       ((F.col("_hi") - 1) / _HOUR_MICROS).cast("int"))
    return tiles.withColumn("_hour", F.explode(hours))


def with_schedule_delay(trips_df: DataFrame, timetable: DataFrame) -> DataFrame:
    """Add ``scheduled_ts`` and ``delay_minutes`` to every trip row.

    Only bus trips get a value: the nearest published departure of the
    trip's line on the departure's date (timetable rows of the date's day
    type, both directions), ties to the earlier one.  The day's schedule
    depends only on (line, day type), so each trip equi-joins the tiles of
    :func:`schedule_tiles` on (line, day type, hour of departure) and keeps
    the one interval holding its time of day: no trip is paired with more
    than one schedule row.  Spark broadcasts the tiles where they are small.
    """
    is_bus = F.col("modal") == "onibus"
    day_start = F.to_date("departure_ts").cast("timestamp_ntz")
    base = trips_df.withColumns({
        "_dt": F.when(is_bus, day_type(F.to_date("departure_ts"))),
        "_h": F.when(is_bus, F.hour("departure_ts")),
        "_tod": F.when(is_bus, F.timestamp_diff("MICROSECOND", day_start, F.col("departure_ts"))),
    })
    tiles = schedule_tiles(timetable).select(
        F.col("line_id").alias("_tl"), F.col("day_type").alias("_tt"), F.col("_hour").alias("_th"),
        "_lo", "_hi", "_s_lo", "_s_hi")
    joined = base.join(
        tiles,
        (F.col("line_id") == F.col("_tl")) & (F.col("_dt") == F.col("_tt"))
        & (F.col("_h") == F.col("_th")) & (F.col("_tod") >= F.col("_lo"))
        & (F.col("_tod") < F.col("_hi")),
        "left")
    lo_gap = F.col("_tod") - F.col("_s_lo")
    hi_gap = F.col("_s_hi") - F.col("_tod")
    nearest = (F.when(F.col("_s_lo").isNull(), F.col("_s_hi"))
               .when(F.col("_s_hi").isNull(), F.col("_s_lo"))
               .when(lo_gap <= hi_gap, F.col("_s_lo"))
               .otherwise(F.col("_s_hi")))
    return (joined.withColumn("_near", nearest)
            .withColumn("scheduled_ts", F.when(F.col("_near").isNotNull(), F.timestamp_add(
                "MICROSECOND", F.col("_near"), day_start)))
            .withColumn("delay_minutes",
                        ((F.col("_tod") - F.col("_near")) / F.lit(60_000_000.0)).cast("double"))
            .select(*trips_df.columns, "scheduled_ts", "delay_minutes"))


def trip_schedule_delay(silver_trips_df: DataFrame, timetable: DataFrame) -> DataFrame:
    """Delay of each bus trip against the nearest published departure."""
    buses = silver_trips_df.filter(F.col("modal") == "onibus").select(
        "trip_id", "modal", "line_id", "departure_ts")
    return with_schedule_delay(buses, timetable).select(
        "trip_id", "line_id", "departure_ts", "scheduled_ts", "delay_minutes")


def daily_trip_otp(trip_delays: DataFrame) -> DataFrame:
    """Timetable punctuality per day, line and mode.

    A trip with no delay (other modes, unscheduled lines) counts as not on
    time; early trips are on time.  Passengers are one per trip.
    """
    on_time = F.count_if(F.col("delay_minutes") <= ON_TIME_MINUTES)
    return (trip_delays
            .groupBy("trip_date", "line_id", "modal")
            .agg(F.count(F.lit(1)).alias("total_viagens"),
                 F.avg("delay_minutes").alias("atraso_medio_min"),
                 on_time.alias("_pontuais"))
            .select("trip_date", "line_id", "modal", "total_viagens",
                    F.col("total_viagens").alias("total_passageiros"), "atraso_medio_min",
                    percent("_pontuais", "total_viagens").alias("otp_pct")))


def line_headway(silver_trips_df: DataFrame) -> DataFrame:
    """Mean minutes between consecutive distinct departures, per line and day.

    For one origin stop the gaps between its sorted distinct departures add
    up to last minus first, and there are (distinct - 1) of them; pooling
    stops is then a sum of sums.  Plain aggregation, no per-stop sort.
    """
    buses = silver_trips_df.filter(
        (F.col("modal") == "onibus") & F.col("line_id").isNotNull()
        & F.col("origin_stop_id").isNotNull() & F.col("departure_ts").isNotNull())
    per_stop = (buses.groupBy("trip_date", "line_id", "origin_stop_id")
                .agg(F.count_distinct("departure_ts").alias("_n"),
                     F.timestamp_diff("MICROSECOND", F.min("departure_ts"),
                                      F.max("departure_ts")).alias("_span")))
    return (per_stop.filter(F.col("_n") > 1)
            .groupBy("trip_date", "line_id")
            .agg(F.sum(F.col("_n") - 1).alias("intervalos"),
                 F.sum("_span").alias("_span"))
            .select("trip_date", "line_id",
                    (F.col("_span") / F.lit(60_000_000.0) / F.col("intervalos"))
                    .alias("headway_medio_min"),
                    "intervalos"))


def daily_trip_counts(silver_trips_df: DataFrame) -> DataFrame:
    """Trips per day, line, mode and origin stop (nulls are their own groups)."""
    return (silver_trips_df.groupBy("trip_date", "line_id", "modal", "origin_stop_id")
            .agg(F.count(F.lit(1)).alias("viagens")))


def intermodal_card_usage(silver_trips_df: DataFrame) -> DataFrame:
    """Cards per day by how many distinct modes they used that day."""
    per_card = (silver_trips_df.filter(F.col("card_hash").isNotNull())
                .groupBy("trip_date", "card_hash")
                .agg(F.count_distinct("modal").cast("int").alias("modos")))
    return per_card.groupBy("trip_date", "modos").agg(F.count(F.lit(1)).alias("cartoes"))


def line_hour_demand_history(silver_trips_df: DataFrame) -> DataFrame:
    """Trips per line, weekday and local hour, with the mean per day seen."""
    return (silver_trips_df
            .filter(F.col("line_id").isNotNull() & F.col("departure_ts").isNotNull())
            .groupBy("line_id", weekday_number("trip_date").alias("dia_da_semana"),
                     F.hour("departure_ts").cast("int").alias("hora_local"))
            .agg(F.count(F.lit(1)).alias("viagens"),
                 F.count_distinct("trip_date").alias("dias"))
            .withColumn("media_viagens_dia", F.col("viagens") / F.col("dias")))


def daily_revenue(stg_taps: DataFrame, silver_trips_df: DataFrame) -> DataFrame:
    """Revenue per day, mode and card type, each fare counted once.

    Metro revenue comes from entry taps; bus and bike revenue from trips,
    with card type 'UNKNOWN'.  Metro trips are left out.
    """
    metro = (stg_taps.filter(F.col("direction") == "ENTRY")
             .select(F.col("event_date").alias("data"), F.lit("metro").alias("modal"),
                     "card_type", F.col("fare_paid").cast("decimal(6,2)").alias("fare_paid")))
    others = (silver_trips_df.filter(F.col("modal").isin("onibus", "bicicleta"))
              .select(F.col("trip_date").alias("data"), "modal",
                      F.lit("UNKNOWN").alias("card_type"), "fare_paid"))
    return (metro.unionByName(others)
            .groupBy("data", "modal", "card_type")
            .agg(F.count(F.lit(1)).alias("transacoes"),
                 F.coalesce(F.sum("fare_paid"), F.lit(0).cast("decimal(16,2)"))
                 .cast("decimal(16,2)").alias("receita")))
