"""Metro demand: hourly tap aggregates and the hourly demand mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import day_period, hour_of_day, weekday_name, weekday_number
from transitlake.functions.metrics import round_half_up

DEMAND_COLUMNS = (
    "estacao", "data", "hora_do_dia", "dia_da_semana", "nome_dia", "total_validacoes",
    "entradas", "saidas", "receita_total", "passageiros_unicos", "periodo", "_dbt_updated_at",
)


def passengers_by_hour(stg_taps: DataFrame) -> DataFrame:
    """Per station, day, UTC hour, direction and card type.

    Revenue sums every fare, exits included; ``passageiros_unicos`` is the
    exact distinct count of cards in the group.
    """
    return (stg_taps
            .groupBy("station_id", "event_date", hour_of_day("event_ts").alias("hora_do_dia"),
                     "direction", "card_type")
            .agg(F.count(F.lit(1)).alias("total_eventos"),
                 F.sum("fare_paid").alias("receita_total"),
                 (F.sum("fare_paid") / F.count(F.lit(1))).cast("double").alias("ticket_medio"),
                 F.count_distinct("card_hash").alias("passageiros_unicos")))


def hourly_station_demand(by_hour: DataFrame, built_at: datetime | None) -> DataFrame:
    """The demand mart per station, day and hour.

    ``passageiros_unicos`` adds up the distinct counts of the direction and
    card-type groups, so a card that enters and exits counts twice; the
    corrected figure is :func:`station_hour_unique_cards`.
    """
    events = F.col("total_eventos")
    df = (by_hour
          .groupBy(F.col("station_id").alias("estacao"), F.col("event_date").alias("data"),
                   "hora_do_dia")
          .agg(F.sum(events).alias("total_validacoes"),
               F.sum(F.when(F.col("direction") == "ENTRY", events).otherwise(0)).alias("entradas"),
               F.sum(F.when(F.col("direction") == "EXIT", events).otherwise(0)).alias("saidas"),
               F.sum("receita_total").alias("receita_total"),
               F.sum("passageiros_unicos").alias("passageiros_unicos"))
          .withColumns({
              "dia_da_semana": weekday_number("data"),
              "nome_dia": weekday_name("data"),
              "periodo": day_period("hora_do_dia"),
          }))
    if built_at is None:
        return df.select(*DEMAND_COLUMNS[:-1])
    stamped = df.withColumn("_dbt_updated_at", F.lit(built_at).cast("timestamp"))
    return stamped.select(*DEMAND_COLUMNS)


def station_hour_unique_cards(stg_taps: DataFrame) -> DataFrame:
    """Distinct cards per station and hour over all directions and card types."""
    return (stg_taps
            .groupBy(F.col("station_id").alias("estacao"), F.col("event_date").alias("data"),
                     hour_of_day("event_ts").alias("hora_do_dia"))
            .agg(F.count_distinct("card_hash").alias("cartoes_distintos")))


def demand_by_period(demand: DataFrame) -> DataFrame:
    """Total taps and mean revenue per station-hour for each day period."""
    return (demand
            .groupBy("periodo")
            .agg(F.sum("total_validacoes").alias("total"),
                 round_half_up(F.sum("receita_total").cast("double")
                               / F.count("receita_total"), 2).alias("receita_media"))
            .orderBy(F.desc("total"), "periodo"))


def demand_heatmap(demand: DataFrame, stops: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Taps per grid cell of ``cell_deg`` degrees and hour of day.

    Stations join the stop registry by exact id; stations without a
    registered position are left out.
    """
    located = (stops.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select(F.col("stop_id").alias("estacao"), "lat", "lon"))
    cell = F.lit(float(cell_deg))
    return (demand.select("estacao", "hora_do_dia", "total_validacoes")
            .join(located, "estacao")
            .groupBy(F.floor(F.col("lat") / cell).cast("bigint").alias("cel_lat"),
                     F.floor(F.col("lon") / cell).cast("bigint").alias("cel_lon"),
                     "hora_do_dia")
            .agg(F.sum("total_validacoes").alias("total_validacoes"),
                 F.count_distinct("estacao").alias("estacoes")))


# A journey pairs an entry with the card's next tap when that tap is an exit
# at another station at most this many minutes later.
MAX_RIDE_MINUTES = 120


def metro_journeys(stg_taps: DataFrame, max_minutes: int = MAX_RIDE_MINUTES) -> DataFrame:
    """Journeys from taps: an ENTRY followed, as the card's next tap (by time,
    then event id), by an EXIT at another station within ``max_minutes``.

    The card's sequence is sorted per (card, day) rather than per card, so a
    card used all day every day never becomes one long task.  A day's last
    tap finds its successor among the first taps of the following day (one
    row per card and day, aggregated with map-side combining); later days
    are too far away to close a journey.
    """
    tap = F.struct("event_ts", "event_id", "station_id", "direction")
    taps = stg_taps.select("card_hash", "event_date", "event_ts", "event_id", "station_id",
                           "direction")
    w = Window.partitionBy("card_hash", "event_date").orderBy("event_ts", "event_id")
    entries = (taps.withColumn("_next", F.lead(tap).over(w))
               .filter(F.col("direction") == "ENTRY"))
    firsts = (taps.groupBy("card_hash", F.date_sub("event_date", 1).alias("event_date"))
              .agg(F.min(tap).alias("_tomorrow")))
    nxt = F.coalesce(F.col("_next"), F.col("_tomorrow"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("event_ts"), nxt["event_ts"]) \
        / F.lit(60_000_000.0)
    return (entries.join(firsts, ["card_hash", "event_date"], "left")
            .filter((nxt["direction"] == "EXIT") & (nxt["station_id"] != F.col("station_id"))
                    & (minutes <= max_minutes))
            .select("card_hash", F.col("event_id").alias("entry_event_id"),
                    F.col("event_ts").alias("entrada_ts"), nxt["event_ts"].alias("saida_ts"),
                    F.col("station_id").alias("estacao_origem"),
                    nxt["station_id"].alias("estacao_destino"), minutes.alias("duracao_min")))


def metro_od_matrix(journeys: DataFrame) -> DataFrame:
    """Journeys and mean ride minutes per day (of entry) and station pair."""
    return (journeys.groupBy(F.to_date("entrada_ts").alias("data"), "estacao_origem",
                             "estacao_destino")
            .agg(F.count(F.lit(1)).alias("viagens"),
                 F.avg("duracao_min").alias("duracao_media_min")))


def card_hours(staging: DataFrame) -> DataFrame:
    """The distinct cards of every station and UTC hour."""
    return staging.select("event_date", F.hour("event_ts").alias("hora"),
                          F.col("station_id").alias("estacao"), "card_hash").distinct()


def riders_by_period(hours: DataFrame) -> DataFrame:
    """Distinct cards per day, week (from Monday) and month, by station and overall.

    ``hours`` are rows of :func:`card_hours`.  Hours first shrink to one row per
    station, day and card; every count is a distinct count over those.
    """
    days = hours.select("event_date", "estacao", "card_hash").distinct()
    periods = F.array(*[F.struct(F.lit(name).alias("periodo"),
                                 F.date_trunc(unit, "event_date").cast("date").alias("inicio"))
                        for name, unit in (("dia", "day"), ("semana", "week"), ("mes", "month"))])
    stations = F.array(F.col("estacao"), F.lit(None).cast("string"))
    each = (days.select(F.inline(periods), "estacao", "card_hash")
            .select("periodo", "inicio", F.explode(stations).alias("estacao"), "card_hash"))
    return (each.distinct().groupBy("periodo", "inicio", "estacao")
            .agg(F.count("*").alias("cartoes")))
