"""The city's lake, kept up to date from the Bronze files of all five sources.

A run takes in the Bronze files that no run took in before, merges them into the
five Silver tables and rebuilds the nine Gold tables from Silver.  In whatever
order files arrive, the tables equal those of one build over all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.contracts import BIKE_EVENT, GPS_EVENT, TAP_EVENT, WEATHER_EVENT
from transitlake.functions import parse_instant
from transitlake.operators import bikes, dimensions, gps, reports, taps, trips, weather
from transitlake.plans.layers import Layers
from transitlake.plans.merge import (
    BIKES_FEED, DAY, GPS_FEED, TAPS_FEED, TRIPS_FEED, Feed, Merged, merge_rows)
from transitlake.plans.marts import DEMAND_TABLE, KPI_TABLE, demand_order, kpi_order
from transitlake.plans.trips import FLEET_AS_OF, REPORT_TABLE, read_trips_silver, report_order
from transitlake.session import fresh_dir
from transitlake.sources.bronze import land_bronze_json, landing_columns, read_event_files
from transitlake.sources.gold import publish, write_version
from transitlake.sources.intake import list_files, new_files, record_files
from transitlake.sources.silver import read_partitioned, write_partitioned
from transitlake.sources.staging import temporary_table
from transitlake.sources.trips_csv import land_trips_csv, read_trips_csv

WEATHER_SOURCE, WEATHER_TABLE = "clima", "stg_clima"
# Raw table, payload and folder keys of the sources that land as JSON.
EVENT_SOURCES = {
    GPS_FEED.source: ("bus_positions", GPS_EVENT, ("ano", "mes", "dia", "hora")),
    TAPS_FEED.source: ("turnstile_taps", TAP_EVENT, ("ano", "mes", "dia")),
    BIKES_FEED.source: ("bike_telemetry", BIKE_EVENT, ("ano", "mes", "dia")),
    WEATHER_SOURCE: ("weather_readings", WEATHER_EVENT, ("ano", "mes", "dia", "hora")),
}
SILVER_TABLES = {f.source: f.silver for f in (GPS_FEED, TAPS_FEED, BIKES_FEED, TRIPS_FEED)} | {
    WEATHER_SOURCE: WEATHER_TABLE}
# Default night of the update: the last day the events cover.
LAST_NIGHT = date(2026, 4, 12)


class MissingSources(Exception):
    """Some sources landed no file on the night of a run; nothing was written."""

    def __init__(self, night: date, sources: list[str]):
        super().__init__(f"no files of {night:%Y-%m-%d} from: {', '.join(sources)}")
        self.sources = sources


@dataclass(frozen=True)
class LakeFolders:
    """Where a lake's files lie."""

    bronze: str
    silver: str
    gold: str

    def table(self, name: str) -> str:
        return f"{self.silver}/{name}"

    def versions(self, name: str) -> str:
        return f"{self.silver}/_versoes/{name}"

    def record(self, source: str) -> str:
        return f"{self.silver}/_arquivos/{source}"


class SilverLayers(Layers):
    """Everything above Silver, derived from the tables of a lake."""

    def __init__(self, spark: SparkSession, tables_dir: str, folders: LakeFolders,
                 now: datetime | None = None):
        super().__init__(spark, tables_dir, now)
        self.folders = folders

    def _silver(self, feed: Feed, like: DataFrame) -> DataFrame:
        return read_partitioned(self.spark, self.folders.table(feed.silver), like.schema, like.columns)

    @cached_property
    def gps_silver(self) -> DataFrame:
        return self._silver(GPS_FEED, gps.silver_from_tagged(self.gps_tagged, self.raw("vehicles"),
                                                             self.now))

    @cached_property
    def taps_silver(self) -> DataFrame:
        return self._silver(TAPS_FEED, taps.silver_from_tagged(self.taps_tagged, self.now))

    @cached_property
    def bikes_silver(self) -> DataFrame:
        return self._silver(BIKES_FEED, bikes.silver_from_tagged(self.bikes_tagged, self.now))

    @cached_property
    def trips_silver(self) -> DataFrame:
        return read_trips_silver(self.spark, self.folders.table(TRIPS_FEED.silver))


def land_tables(layers: Layers, bronze: str) -> None:
    """Land the rows of the five raw tables in a Bronze folder, as their feeds would.

    Events become JSON and trips CSV, under the folders of their ``_file`` and
    with ``_file`` and ``_pos`` as fields.
    """
    for source, (table, payload, keys) in EVENT_SOURCES.items():
        columns = [*payload.names, "_file", "_pos"]
        events = layers.raw(table).select(*columns, *landing_columns("_file", keys))
        land_bronze_json(events, bronze, source, columns, keys)
    land_trips_csv(layers.raw("trips"), bronze)


def merge_weather(new: DataFrame, silver_path: str, versions_path: str) -> Merged:
    """Merge readings into the hourly weather table, rewriting the dates they touch.

    Every reading counts, repeats included; only those of a file that is taken in
    again replace their first copies.
    """
    spark = new.sparkSession
    day = F.to_date(parse_instant("timestamp"))
    with temporary_table(new.withColumn(DAY, day), "new_weather") as fresh:
        days, rows, files = fresh.agg(F.collect_set(DAY), F.count("*"),
                                      F.count_distinct("_file")).first()
        stored = read_partitioned(spark, versions_path, fresh.schema, fresh.columns)
        kept = stored.filter(F.col(DAY).isin(*days)).join(
            fresh.select("_origin").distinct(), "_origin", "left_anti").select(*fresh.columns)
        with temporary_table(kept.unionByName(fresh.filter(F.col(DAY).isNotNull())),
                             "weather") as readings:
            hourly = weather.weather_hourly(readings).withColumn("data", F.to_date("hour_ts"))
            write_partitioned(hourly, silver_path)
            write_partitioned(readings, versions_path, by=DAY)
    return Merged(rows, files)


def take_in(layers: Layers, folders: LakeFolders, until: date | None = None,
            night: date | None = None) -> dict[str, int]:
    """Merge all Bronze files not taken in before into the Silver tables.

    With ``night``, every source must have landed a file on that date; otherwise
    :class:`MissingSources` is raised before anything is written.  With ``until``
    only files landed before that date are taken.  Returns the number of source
    files taken in per source; where there are none, no date is rewritten.
    """
    spark, now = layers.spark, layers.now
    files = {source: list_files(spark, f"{folders.bronze}/{source}",
                                "csv" if source == TRIPS_FEED.source else "json")
             for source in SILVER_TABLES}
    if night is not None:
        missing = [s for s, f in files.items() if f.filter(F.col("landed") == F.lit(night)).isEmpty()]
        if missing:
            raise MissingSources(night, missing)
    vehicles = layers.raw("vehicles")
    to_silver: dict[str, tuple[Feed, Callable[[DataFrame], DataFrame]]] = {
        GPS_FEED.source: (GPS_FEED, lambda t: gps.silver_from_tagged(t, vehicles, now)),
        TAPS_FEED.source: (TAPS_FEED, lambda t: taps.silver_from_tagged(t, now)),
        BIKES_FEED.source: (BIKES_FEED, lambda t: bikes.silver_from_tagged(t, now)),
        TRIPS_FEED.source: (TRIPS_FEED, lambda t: trips.silver_trips(t, now)),
    }
    taken = {}
    for source, table in SILVER_TABLES.items():
        paths = new_files(spark, files[source], folders.record(source), until)
        taken[source] = 0
        if not paths:
            continue
        new = read_trips_csv(spark, paths) if source == TRIPS_FEED.source \
            else read_event_files(spark, paths, EVENT_SOURCES[source][1])
        places = folders.table(table), folders.versions(table)
        merged = merge_weather(new, *places) if source == WEATHER_SOURCE \
            else merge_rows(to_silver[source][0], new, to_silver[source][1], *places)
        record_files(spark, paths, folders.record(source))
        taken[source] = merged.files
    return taken


@dataclass(frozen=True)
class GoldTable:
    """A Gold table: how it is derived from Silver, and the order readers see."""

    rows: Callable[[SilverLayers], DataFrame]
    order: list[Column] = field(default_factory=list)


def gold_tables() -> dict[str, GoldTable]:
    return {
        "fct_viagens_diarias": GoldTable(lambda s: trips.daily_trip_counts(s.trips_silver)),
        "fct_receita_diaria": GoldTable(lambda s: s.revenue),
        "fct_trips_bikes": GoldTable(lambda s: s.bike_trips),
        "dim_veiculos": GoldTable(lambda s: dimensions.fleet_status(
            s.raw("vehicles"), s.trips_silver, FLEET_AS_OF)),
        "dim_paradas": GoldTable(lambda s: s.stop_dimension),
        "dim_calendario": GoldTable(lambda s: s.calendar()),
        DEMAND_TABLE: GoldTable(lambda s: s.demand, demand_order()),
        KPI_TABLE: GoldTable(lambda s: s.kpi, kpi_order()),
        REPORT_TABLE: GoldTable(lambda s: reports.monthly_regulatory_report(
            s.trip_delays, s.revenue, s.kpi), report_order()),
    }


def build_gold(silver: SilverLayers) -> dict[str, str]:
    """Write a new version of every Gold table and publish it under its name for SQL."""
    paths = {name: write_version(table.rows(silver), silver.folders.gold, name, table.order)
             for name, table in gold_tables().items()}
    for name, path in paths.items():
        publish(silver.spark, name, path, silver.folders.gold)
    return paths


def update_lake(spark: SparkSession, tables_dir: str, folders: LakeFolders,
                until: date | None = None, night: date | None = None) -> dict[str, int]:
    """One run: take in new Bronze files, then rebuild Gold if there were any."""
    silver = SilverLayers(spark, tables_dir, folders)
    taken = take_in(silver, folders, until, night)
    if any(taken.values()):
        build_gold(silver)
    return taken


def count_rows(spark: SparkSession, folders: LakeFolders) -> dict[tuple[str, str], int]:
    """Rows of every table of the lake, by layer and name."""
    silver = {("silver", name): read_partitioned(
        spark, folders.table(name), T.StructType(), []).count() for name in SILVER_TABLES.values()}
    return silver | {("gold", name): spark.table(name).count() for name in gold_tables()}


def _fresh_lake(layers: Layers, job: str) -> LakeFolders:
    area = fresh_dir(layers.spark, job)
    land_tables(layers, f"{area}/bronze")
    return LakeFolders(f"{area}/bronze", f"{area}/silver", f"{area}/gold")


def city_lake_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole lake from landed Bronze files and list its tables with their rows."""
    folders = _fresh_lake(Layers(spark, tables_dir), "city_lake_build")
    update_lake(spark, tables_dir, folders)
    rows = [(*table, n) for table, n in count_rows(spark, folders).items()]
    return spark.createDataFrame(rows, "camada string, tabela string, linhas bigint")


def city_lake_nightly_update(spark: SparkSession, tables_dir: str,
                             noite: date = LAST_NIGHT) -> DataFrame:
    """Bring a lake that holds all earlier files up to date in one nightly run.

    Returns each table's rows before and after, and for Silver tables the source
    files taken in.  If a source sent nothing on ``noite``, the run stops before
    it writes and names the missing sources.
    """
    folders = _fresh_lake(Layers(spark, tables_dir), "city_lake_nightly_update")
    update_lake(spark, tables_dir, folders, until=noite)
    before = count_rows(spark, folders)
    try:
        taken = update_lake(spark, tables_dir, folders, night=noite)
    except MissingSources as stopped:
        print(f"Nightly update stopped: {stopped}")
        taken = dict.fromkeys(SILVER_TABLES, 0)
    files = {SILVER_TABLES[source]: n for source, n in taken.items()}
    rows = [(*table, before[table], n, files.get(table[1]))
            for table, n in count_rows(spark, folders).items()]
    return spark.createDataFrame(rows, "camada string, tabela string, linhas_antes bigint, "
                                       "linhas bigint, arquivos_novos bigint")
