"""Streaming aggregates: hourly station demand and live line activity.

Both group by event-time tumbling windows and emit a window once, when the
watermark passes its end (append mode), so downstream tables only ever
receive closed windows.  Distinct cards and buses are exact: events are first
summed per id and window and then per group, so the ids of a busy station or
line are spread over all tasks and no state row holds a set of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import day_period, percent, weekday_name, weekday_number

DEMAND_COLUMNS = (
    "estacao", "data", "hora_do_dia", "dia_da_semana", "nome_dia", "total_validacoes",
    "entradas", "saidas", "receita_total", "passageiros_unicos", "periodo",
)


def hourly_tap_groups(silver_taps: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Closed one-hour windows per station, direction and card type."""
    groups = ("station_id", "direction", "card_type")
    return (silver_taps
            .withWatermark("timestamp", delay)
            .groupBy(F.window("timestamp", "1 hour"), *groups, "card_hash")
            .agg(F.count(F.lit(1)).alias("_events"),
                 F.sum(F.col("fare_paid").cast("decimal(6,2)")).alias("_fares"))
            .groupBy(F.window("window", "1 hour"), *groups)
            .agg(F.sum("_events").alias("total_eventos"), F.sum("_fares").alias("receita_total"),
                 F.count("card_hash").alias("passageiros_unicos")))


def demand_from_groups(groups: DataFrame) -> DataFrame:
    """The demand mart's columns from closed window groups of one batch.

    All groups of a window close together, so each micro-batch holds whole
    station-hours and this plain aggregation is exact.
    """
    events = F.col("total_eventos")
    start = F.col("window.start")
    return (groups
            .groupBy(F.col("station_id").alias("estacao"), F.to_date(start).alias("data"),
                     F.hour(start).cast("int").alias("hora_do_dia"))
            .agg(F.sum(events).alias("total_validacoes"),
                 F.sum(F.when(F.col("direction") == "ENTRY", events).otherwise(0))
                 .alias("entradas"),
                 F.sum(F.when(F.col("direction") == "EXIT", events).otherwise(0)).alias("saidas"),
                 F.sum("receita_total").cast("decimal(26,2)").alias("receita_total"),
                 F.sum("passageiros_unicos").alias("passageiros_unicos"))
            .withColumns({"dia_da_semana": weekday_number("data"), "nome_dia": weekday_name("data"),
                          "periodo": day_period("hora_do_dia")})
            .select(*DEMAND_COLUMNS))


def write_demand_batch(out_path: str):
    """foreachBatch writer: each batch lands in its own folder, overwritten on
    replay, so a retried batch never duplicates hours."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (demand_from_groups(batch).write.mode("overwrite")
         .parquet(f"{out_path.rstrip('/')}/batch={batch_id}"))
    return write


def line_activity(silver_gps: DataFrame, delay: str = "10 minutes",
                  width: str = "5 minutes") -> DataFrame:
    """Per line and five-minute window: buses, readings, speed, delayed share."""
    return (silver_gps.filter(F.col("is_outlier") == F.lit(False))
            .withWatermark("timestamp", delay)
            .groupBy("line_id", F.window("timestamp", width), "vehicle_id")
            .agg(F.count(F.lit(1)).alias("_readings"), F.sum("speed_kmh").alias("_speeds"),
                 F.count("speed_kmh").alias("_measured"),
                 F.count_if(F.col("status") == "delayed").alias("_delayed"))
            .groupBy("line_id", F.window("window", width))
            .agg(F.count("vehicle_id").alias("veiculos"), F.sum("_readings").alias("leituras"),
                 F.try_divide(F.sum("_speeds"), F.sum("_measured")).alias("velocidade_media"),
                 F.sum("_delayed").alias("_atrasadas"))
            .select("line_id", F.col("window.start").alias("window_start"), "veiculos",
                    "leituras", "velocidade_media",
                    percent("_atrasadas", "leituras").alias("pct_atrasado")))
