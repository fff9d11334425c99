"""Staging views, Gold marts and the reports over them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import demand, fleet, forecast, reports
from transitlake.plans.layers import Layers
from transitlake.session import fresh_dir
from transitlake.sources.gold import rebuild
from transitlake.sources.silver import read_partitioned, write_partitioned
from transitlake.sources.staging import stage_table, temporary_table

# Names of the two Gold marts.
KPI_TABLE = "kpi_operacional_diario"
DEMAND_TABLE = "agg_demanda_por_hora"
# Last day of the history that the default forecast learns from.
FORECAST_CUTOFF = date(2026, 4, 5)


def kpi_order() -> list:
    """Reader order of the KPI mart: newest day first, then line."""
    return [F.col("data").desc(), F.col("linha").asc_nulls_last(),
            F.col("tipo_veiculo").asc_nulls_last()]


def demand_order() -> list:
    """Reader order of the demand mart: newest day first, then station and hour."""
    return [F.col("data").desc(), F.col("estacao").asc_nulls_last(), F.col("hora_do_dia").asc()]


def gps_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view of Silver GPS."""
    return Layers(spark, tables_dir).gps_staging


def taps_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of Silver taps with decimal fares."""
    return Layers(spark, tables_dir).taps_staging


def vehicle_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, line and day: speed, occupancy and operating readings."""
    return Layers(spark, tables_dir).vehicle_days


def daily_line_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily operational KPI mart per day, line and vehicle type."""
    return rebuild(Layers(spark, tables_dir).kpi, fresh_dir(spark, "daily_line_kpi"), KPI_TABLE,
                   kpi_order())


def line_day_excluded_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier readings excluded from each KPI line-day."""
    return fleet.line_day_excluded_outliers(Layers(spark, tables_dir).gps_staging)


def line_hour_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus crowding per line and local hour of day."""
    return fleet.line_hour_occupancy(Layers(spark, tables_dir).gps_staging)


def hourly_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position of each bus per day and hour."""
    return fleet.hourly_vehicle_positions(Layers(spark, tables_dir).gps_staging)


def passengers_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps per station, day, hour, direction and card type."""
    return Layers(spark, tables_dir).passengers_by_hour


def hourly_station_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the hourly demand mart per station, day and hour."""
    return rebuild(Layers(spark, tables_dir).demand, fresh_dir(spark, "hourly_station_demand"),
                   DEMAND_TABLE, demand_order())


def station_hour_unique_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards per station and hour over all directions and card types."""
    return demand.station_hour_unique_cards(Layers(spark, tables_dir).taps_staging)


def demand_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total taps and mean station-hour revenue per day period."""
    return demand.demand_by_period(Layers(spark, tables_dir).demand)


def demand_heatmap(spark: SparkSession, tables_dir: str, cell_deg: float = 0.01) -> DataFrame:
    """Metro taps per grid cell and hour of day over the whole history."""
    layers = Layers(spark, tables_dir)
    return demand.demand_heatmap(layers.demand, layers.raw("stops"), cell_deg)


def otp_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI line-day rows and mean OTP per OTP class."""
    return reports.otp_class_distribution(Layers(spark, tables_dir).kpi)


def top_otp_line_days(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten KPI line-days with the highest OTP."""
    return reports.top_otp_line_days(Layers(spark, tables_dir).kpi, k)


def metro_journeys_od(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro origin-destination matrix per day from paired entry and exit taps."""
    return demand.metro_od_matrix(demand.metro_journeys(Layers(spark, tables_dir).taps_staging))


def add_card_hours(staging: DataFrame, path: str) -> DataFrame:
    """Add taps to the stored cards per station and hour, and return the whole table.

    Only the dates of the new taps are read and written again; taps that were
    added before change nothing.
    """
    spark, new = staging.sparkSession, demand.card_hours(staging)
    with temporary_table(new, "card_hours") as fresh:
        stored = read_partitioned(spark, path, fresh.schema, fresh.columns)
        dates = [r[0] for r in fresh.select("event_date").distinct().collect()]
        kept = stored.filter(F.col("event_date").isin(*dates))
        with temporary_table(kept.unionByName(fresh).distinct(), "card_hours") as merged:
            write_partitioned(merged, path, by="event_date")
        return read_partitioned(spark, path, fresh.schema, fresh.columns)


def metro_riders_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct metro cards per day, week and month, by station and overall."""
    path = f"{fresh_dir(spark, 'metro_riders_by_period')}/cartoes_por_hora"
    return demand.riders_by_period(add_card_hours(Layers(spark, tables_dir).taps_staging, path))


def station_demand_forecast(spark: SparkSession, tables_dir: str,
                            cutoff: date = FORECAST_CUTOFF) -> DataFrame:
    """Taps forecast per metro station and hour for the week after a date."""
    hourly = Layers(spark, tables_dir).demand.select("estacao", "data", "hora_do_dia",
                                                     "total_validacoes")
    return forecast.station_demand_forecast(stage_table(hourly, "station_demand"), cutoff)
