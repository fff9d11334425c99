"""Trip-table jobs: Silver upsert, extracts, timetable delay and trip facts,
dimensions and the monthly regulatory report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import dimensions, reports, trips
from transitlake.plans.layers import CALENDAR_END, CALENDAR_START, Layers
from transitlake.plans.merge import TRIPS_FEED, merge_rows
from transitlake.session import fresh_dir
from transitlake.sources.gold import rebuild
from transitlake.sources.intake import list_files
from transitlake.sources.silver import read_partitioned
from transitlake.sources.trips_csv import (
    RECORD_COLUMNS, land_trips_csv, read_trips_csv, select_range)

# Default range of the incremental extract: the local days the data covers.
EXTRACT_SINCE = date(2026, 3, 16)
EXTRACT_UNTIL = date(2026, 4, 13)
# Default reference dates of the fleet status and of the worst-lines report.
FLEET_AS_OF = date(2026, 4, 12)
REPORT_AS_OF = date(2026, 4, 13)
REPORT_TABLE = "rpt_regulatorio_mensal"


def report_order() -> list:
    """Reader order of the monthly report: newest month first, then mode."""
    return [F.col("mes").desc(), F.col("modal")]


def upsert_trips(spark: SparkSession, extract: DataFrame, silver_path: str,
                 versions_path: str, now: datetime) -> DataFrame:
    """Merge an extract into the Silver trip table at ``silver_path`` and return it.

    Only the trip dates touched by the merge are rewritten.  Merging an extract
    again, even after later ones, changes nothing.  Rejected trips are the
    rejected ones among the current versions in ``versions_path``.
    """
    merge_rows(TRIPS_FEED, extract, lambda t: trips.silver_trips(t, now), silver_path,
               versions_path)
    return read_trips_silver(spark, silver_path)


def read_trips_silver(spark: SparkSession, path: str) -> DataFrame:
    """The Silver trip table."""
    return read_partitioned(spark, path, trips.SILVER_SCHEMA, trips.SILVER_COLUMNS)


def trips_upsert_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all trip extracts, from landed CSV, into a new Silver trip table and return it."""
    layers = Layers(spark, tables_dir)
    area = fresh_dir(spark, "trips_upsert_silver")
    landed = land_trips_csv(layers.raw("trips"), f"{area}/bronze")
    return upsert_trips(spark, read_trips_csv(spark, landed), f"{area}/silver/viagens",
                        f"{area}/silver/_versoes/viagens", layers.now)


DAILY_LOAD = ("data_extracao date, linhas bigint, novas bigint, atualizadas bigint, "
              "removidas bigint, total_silver bigint")


def load_daily_extracts(spark: SparkSession, bronze: str, silver_path: str, versions_path: str,
                        now: datetime) -> DataFrame:
    """Merge the landed extracts one date after the other; one row per date.

    ``novas``, ``atualizadas`` and ``removidas`` count the trips that a load
    added to the Silver table, gave other values and took out because their
    latest version is invalid.
    """
    files = list_files(spark, f"{bronze}/viagens", "csv").groupBy("landed").agg(
        F.collect_list("path").alias("paths")).orderBy("landed").collect()
    total = read_trips_silver(spark, silver_path).count()
    rows = []
    for day, paths in files:
        load = merge_rows(TRIPS_FEED, read_trips_csv(spark, paths),
                          lambda t: trips.silver_trips(t, now), silver_path, versions_path,
                          count_changes=True)
        total += load.added - load.removed
        rows.append((day, load.rows, load.added, load.changed, load.removed, total))
    return spark.createDataFrame(rows, DAILY_LOAD)


def trips_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trip extracts into Silver one day at a time and report each load's changes."""
    layers = Layers(spark, tables_dir)
    area = fresh_dir(spark, "trips_daily_load")
    land_trips_csv(layers.raw("trips"), f"{area}/bronze")
    return load_daily_extracts(spark, f"{area}/bronze", f"{area}/silver/viagens",
                               f"{area}/silver/_versoes/viagens", layers.now)


def trips_incremental_extract(spark: SparkSession, tables_dir: str,
                              since: date = EXTRACT_SINCE,
                              until: date = EXTRACT_UNTIL) -> DataFrame:
    """Land the trips of [since, until) as CSV under their extract dates and read them back."""
    layers = Layers(spark, tables_dir)
    landed = land_trips_csv(select_range(layers.raw("trips"), since, until),
                            fresh_dir(spark, "trips_extract"))
    return read_trips_csv(spark, landed).select(*RECORD_COLUMNS)


def trip_schedule_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay of each bus trip against the nearest published departure."""
    layers = Layers(spark, tables_dir)
    return trips.trip_schedule_delay(layers.trips_silver, layers.raw("timetable"))


def daily_trip_otp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable punctuality per day, line and mode."""
    return Layers(spark, tables_dir).trip_otp


def line_headway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean headway per bus line and day."""
    return trips.line_headway(Layers(spark, tables_dir).trips_silver)


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day, line, mode and origin stop."""
    return trips.daily_trip_counts(Layers(spark, tables_dir).trips_silver)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day, mode and card type, each fare counted once."""
    return Layers(spark, tables_dir).revenue


def intermodal_card_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per day by number of distinct modes used."""
    return trips.intermodal_card_usage(Layers(spark, tables_dir).trips_silver)


def line_hour_demand_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per line, weekday and local hour for fleet sizing."""
    return trips.line_hour_demand_history(Layers(spark, tables_dir).trips_silver)


def worst_otp_lines(spark: SparkSession, tables_dir: str,
                    as_of: date = REPORT_AS_OF) -> DataFrame:
    """The ten bus lines with the lowest mean daily punctuality in 30 days."""
    return reports.worst_otp_lines(Layers(spark, tables_dir).trip_otp, as_of)


def monthly_regulatory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produce the monthly report per mode for the regulator."""
    layers = Layers(spark, tables_dir, stage=("trips_silver",))
    report = reports.monthly_regulatory_report(layers.trip_delays, layers.revenue, layers.kpi)
    return rebuild(report, fresh_dir(spark, REPORT_TABLE), REPORT_TABLE, report_order())


def fleet_status_dimension(spark: SparkSession, tables_dir: str,
                           as_of: date = FLEET_AS_OF) -> DataFrame:
    """Fleet registry with last trip and activity status."""
    layers = Layers(spark, tables_dir)
    return dimensions.fleet_status(layers.raw("vehicles"), layers.trips_silver, as_of)


def stop_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops and stations of all modes with location."""
    return Layers(spark, tables_dir, stage=("trips_silver", "bikes_silver")).stop_dimension


def calendar_dimension(spark: SparkSession, tables_dir: str, start: date = CALENDAR_START,
                       end: date = CALENDAR_END) -> DataFrame:
    """Calendar with weekday, holiday and peak-day flags."""
    return Layers(spark, tables_dir).calendar(start, end)


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips joined to the fleet, stop and calendar dimensions."""
    layers = Layers(spark, tables_dir, stage=("trips_silver", "bikes_silver", "stop_dimension"))
    return dimensions.enrich_trips(layers.trips_silver, layers.raw("vehicles"),
                                   layers.stop_dimension, layers.calendar())
