"""Reports over the Gold marts and trip facts: rankings, distributions,
previews and the monthly regulatory report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import percent, round_half_up
from transitlake.functions.metrics import OTP_CRITICAL

# A trip is punctual when it leaves at most this many minutes late.
ON_TIME_MINUTES = 5.0


def otp_class_distribution(kpi: DataFrame) -> DataFrame:
    """KPI rows and their mean OTP per OTP class (rows, not distinct lines)."""
    return (kpi.groupBy("classificacao_otp")
            .agg(F.count(F.lit(1)).alias("linhas"),
                 round_half_up(F.avg("otp_pct"), 1).alias("otp_medio")))


def top_otp_line_days(kpi: DataFrame, k: int = 10) -> DataFrame:
    """The k KPI line-days with the highest OTP rounded to one place.

    Ties break by newest day, then line and vehicle type (null type last),
    so the ranking is total.  Planned as a bounded top-k, not a full sort.
    """
    order = [F.col("otp_pct").desc(), F.col("data").desc(), F.col("linha").asc_nulls_last(),
             F.col("tipo_veiculo").asc_nulls_last()]
    top = (kpi.select("linha", "data", "tipo_veiculo", "veiculos_ativos",
                      round_half_up("otp_pct", 1).alias("otp_pct"), "classificacao_otp")
           .orderBy(*order).limit(k))
    return (top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("posicao", "linha", "data", "veiculos_ativos", "otp_pct", "classificacao_otp"))


def preview(df: DataFrame, order: list[str], n: int = 3) -> DataFrame:
    """The first n rows in a total order, so the preview is repeatable."""
    return df.orderBy(*order).limit(n)


def worst_otp_lines(trip_otp: DataFrame, as_of: date, days: int = 30, k: int = 10) -> DataFrame:
    """The k bus lines with the lowest mean daily OTP since ``as_of - days``."""
    since = as_of - timedelta(days=days)
    order = [F.col("media_otp").asc(), F.col("line_id").asc()]
    ranked = (trip_otp
              .filter((F.col("modal") == "onibus") & F.col("line_id").isNotNull()
                      & (F.col("trip_date") >= F.lit(since)))
              .groupBy("line_id")
              .agg(F.avg("otp_pct").alias("media_otp"), F.count(F.lit(1)).alias("dias"))
              .orderBy(*order).limit(k))
    return (ranked.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("posicao", "line_id", "media_otp", "dias"))


def monthly_regulatory_report(trip_delays: DataFrame, revenue: DataFrame,
                              kpi: DataFrame) -> DataFrame:
    """Per month and mode: trips, trip-weighted OTP, revenue, critical line-days.

    ``trip_delays`` holds one row per Silver trip with ``delay_minutes``
    (null for modes without a timetable).  Months follow the trip date for
    trips and the fact date for revenue and KPIs.
    """
    trips = (trip_delays
             .groupBy(F.trunc("trip_date", "month").alias("mes"), "modal")
             .agg(F.count(F.lit(1)).alias("viagens"),
                  F.count_if(F.col("delay_minutes") <= ON_TIME_MINUTES).alias("_pontuais")))
    money = (revenue
             .groupBy(F.trunc("data", "month").alias("mes"), "modal")
             .agg(F.sum("receita").alias("receita")))
    critical = (kpi.filter(F.col("classificacao_otp") == OTP_CRITICAL)
                .groupBy(F.trunc("data", "month").alias("mes"))
                .agg(F.count(F.lit(1)).alias("_criticas"))
                .withColumn("modal", F.lit("onibus")))
    bus = F.col("modal") == "onibus"
    return (trips.join(money, ["mes", "modal"], "full")
            .join(critical, ["mes", "modal"], "left")
            .filter(F.col("modal").isin("onibus", "metro", "bicicleta"))
            .select(
                "mes", "modal",
                F.coalesce("viagens", F.lit(0).cast("bigint")).alias("viagens"),
                F.when(bus, percent("_pontuais", "viagens")).alias("otp_pct"),
                F.coalesce("receita", F.lit(0).cast("decimal(26,2)")).cast("decimal(26,2)")
                 .alias("receita"),
                F.when(bus, F.coalesce("_criticas", F.lit(0).cast("bigint"))).alias(
                    "linhas_dia_criticas")))
