"""Hourly weather staging and its relation to demand and delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import parse_instant


def weather_hourly(raw: DataFrame) -> DataFrame:
    """One row per UTC hour: mean precipitation over all of its readings.

    Readings whose time does not parse are dropped; both stations and
    republished readings count, so a revision averages with the original.
    """
    return (raw.withColumn("_instant", parse_instant("timestamp"))
            .filter(F.col("_instant").isNotNull())
            .groupBy(F.date_trunc("hour", "_instant").alias("hour_ts"))
            .agg(F.avg("precip_mm").alias("precip_mm"), F.count(F.lit(1)).alias("leituras")))


def precipitation_impact(by_hour: DataFrame, value: str, weather: DataFrame) -> DataFrame:
    """Correlation of precipitation with an hourly value, and wet/dry means.

    ``by_hour`` has ``hour_ts`` and ``value``.  Hours present on both sides
    with a known precipitation take part; a wet hour has precip_mm > 0.  The
    correlation is null where either side never changes.
    """
    joined = (by_hour.select("hour_ts", F.col(value).cast("double").alias("_v"))
              .join(weather.filter(F.col("precip_mm").isNotNull()).select("hour_ts", "precip_mm"),
                    "hour_ts"))
    wet = F.col("precip_mm") > 0
    dry = F.col("precip_mm") == 0
    stats = joined.agg(
        F.count(F.lit(1)).alias("horas"),
        F.try_divide(F.covar_pop("precip_mm", "_v"),
                     F.stddev_pop("precip_mm") * F.stddev_pop("_v")).alias("_corr"),
        (F.min("precip_mm") == F.max("precip_mm")).alias("_steady_rain"),
        (F.min("_v") == F.max("_v")).alias("_steady_value"),
        F.count_if(wet).alias("horas_chuva"), F.count_if(dry).alias("horas_secas"),
        F.avg(F.when(wet, F.col("_v"))).alias("media_chuva"),
        F.avg(F.when(dry, F.col("_v"))).alias("media_seca"))
    degenerate = F.col("_steady_rain") | F.col("_steady_value") | F.isnan("_corr")
    return stats.select(
        "horas", F.when(~F.coalesce(degenerate, F.lit(True)), F.col("_corr")).alias("correlacao"),
        "horas_chuva", "horas_secas", "media_chuva", "media_seca")
