"""Bus fleet facts and the daily operational KPI mart.

The KPI is built in two levels on purpose: per vehicle and day first, then
per line, day and vehicle type as unweighted means of the vehicle means.
Both levels are plain aggregations, so Spark combines partial results on
the map side before each shuffle and a busy line does not skew a task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import local_hour, otp_class, percent, round_half_up

# A reading counts as "in operation" above this speed (strictly greater),
# with a status that is present and not 'out_of_service'.
OPERATING_SPEED_KMH = 10.0
OUT_OF_SERVICE = "out_of_service"
# Occupancy at or above this percentage counts as crowded.
CROWDED_PCT = 90

KPI_COLUMNS = (
    "data", "linha", "tipo_veiculo", "veiculos_ativos", "velocidade_media_kmh",
    "ocupacao_media_pct", "ocupacao_pico_pct", "total_leituras", "total_outliers",
    "otp_pct", "classificacao_otp", "_dbt_updated_at",
)


def exclude_outliers(stg_gps: DataFrame) -> DataFrame:
    """Drop readings flagged as outliers; a null flag is dropped too."""
    return stg_gps.filter(F.col("is_outlier") == F.lit(False))


def vehicle_day_stats(stg_gps: DataFrame) -> DataFrame:
    """Per day, line, vehicle, type and capacity, outliers excluded."""
    operating = ((F.col("speed_kmh") > OPERATING_SPEED_KMH) & F.col("status").isNotNull()
                 & (F.col("status") != OUT_OF_SERVICE))
    return (exclude_outliers(stg_gps)
            .groupBy("event_date", "line_id", "vehicle_id", "vehicle_type", "vehicle_capacity")
            .agg(F.avg("speed_kmh").alias("velocidade_media_kmh"),
                 F.avg("occupancy_pct").alias("ocupacao_media_pct"),
                 F.max("occupancy_pct").cast("int").alias("ocupacao_maxima_pct"),
                 F.count(F.lit(1)).alias("leituras_gps"),
                 F.count_if(F.coalesce(F.col("is_outlier"), F.lit(False)))
                 .alias("leituras_outlier"),
                 F.count_if(F.coalesce(operating, F.lit(False))).alias("leituras_em_operacao")))


def daily_line_kpi(vehicle_days: DataFrame, built_at: datetime) -> DataFrame:
    """The KPI mart per day, line and vehicle type (null type is its own row).

    ``otp_pct`` is the share of readings in operation, a movement measure;
    timetable punctuality lives in the trip facts.  Type and capacity are
    looked up by vehicle id in a registry keyed by it, so each vehicle has
    exactly one vehicle-day row per day, line and type: counting those rows
    counts distinct vehicles without a second distinct-aggregation shuffle.
    """
    otp = round_half_up(percent(F.sum("leituras_em_operacao"), F.sum("leituras_gps")), 2)
    return (vehicle_days
            .groupBy(F.col("event_date").alias("data"), F.col("line_id").alias("linha"),
                     F.col("vehicle_type").alias("tipo_veiculo"))
            .agg(F.count(F.lit(1)).alias("veiculos_ativos"),
                 round_half_up(F.avg("velocidade_media_kmh"), 1).alias("velocidade_media_kmh"),
                 round_half_up(F.avg("ocupacao_media_pct"), 1).alias("ocupacao_media_pct"),
                 F.max("ocupacao_maxima_pct").cast("int").alias("ocupacao_pico_pct"),
                 F.sum("leituras_gps").alias("total_leituras"),
                 F.sum("leituras_outlier").alias("total_outliers"),
                 otp.alias("otp_pct"))
            .withColumn("classificacao_otp", otp_class("otp_pct"))
            .withColumn("_dbt_updated_at", F.lit(built_at).cast("timestamp"))
            .select(*KPI_COLUMNS))


def line_day_excluded_outliers(stg_gps: DataFrame) -> DataFrame:
    """Outlier readings left out of each KPI line-day, and all readings."""
    return (stg_gps
            .groupBy(F.col("event_date").alias("data"), F.col("line_id").alias("linha"),
                     F.col("vehicle_type").alias("tipo_veiculo"))
            .agg(F.count_if(F.coalesce(F.col("is_outlier"), F.lit(False)))
                 .alias("outliers_excluidos"),
                 F.count(F.lit(1)).alias("leituras_totais")))


def line_hour_occupancy(stg_gps: DataFrame) -> DataFrame:
    """Crowding per line and hour of the city clock, outliers excluded."""
    occ = F.col("occupancy_pct")
    return (exclude_outliers(stg_gps)
            .filter(occ.isNotNull())
            .groupBy("line_id", local_hour("event_ts").alias("hora_local"))
            .agg(F.count(F.lit(1)).alias("leituras"),
                 F.avg(occ).alias("ocupacao_media"),
                 F.max(occ).cast("int").alias("ocupacao_maxima"),
                 F.count_if(occ >= CROWDED_PCT).alias("_lotadas"))
            .withColumn("pct_lotado", percent("_lotadas", "leituras"))
            .drop("_lotadas"))


def hourly_vehicle_positions(stg_gps: DataFrame) -> DataFrame:
    """Mean position of each bus per day and UTC hour, outliers included."""
    return (stg_gps
            .groupBy("vehicle_id", "event_date", F.hour("event_ts").cast("int").alias("hora"))
            .agg(F.avg("lat").alias("lat_media"), F.avg("lon").alias("lon_media"),
                 F.count(F.lit(1)).alias("leituras")))


def line_speed_profile(stg_gps: DataFrame) -> DataFrame:
    """Mean and 10th-percentile speed per line and local hour, outliers excluded.

    The percentile is exact: Spark merges counts per distinct speed, which
    sensors report in coarse steps, so a busy line needs little memory.
    """
    return (stg_gps.filter(F.col("is_outlier") == F.lit(False))
            .groupBy("line_id", local_hour("event_ts").alias("hora_local"))
            .agg(F.count(F.lit(1)).alias("leituras"),
                 F.avg("speed_kmh").alias("velocidade_media"),
                 F.percentile("speed_kmh", 0.1).alias("velocidade_p10")))
