"""Whole-run entry points: the nightly batch, the one-day incremental run,
reprocessing chosen dates, gated Gold publication, Bronze landing and the
card pseudonymization export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.contracts import GPS_EVENT
from transitlake.functions import parse_instant, salted_sha256
from transitlake.operators import demand, fleet, gps, taps
from transitlake.operators.quality import run_checks
from transitlake.plans.cleaning import (
    clean_gps_source, clean_taps_source, clean_to_silver, metrics_frame)
from transitlake.plans.layers import Layers
from transitlake.plans.marts import DEMAND_TABLE, KPI_TABLE, demand_order, kpi_order
from transitlake.session import fresh_dir
from transitlake.sources.bronze import land_bronze_json, landing_columns, read_landed_json
from transitlake.sources.gold import gold_catalog, publish, published_location, write_version
from transitlake.sources.silver import empty_partitions, read_partitioned

# Default day of the incremental run and dates of the reprocessing job.
PREVIOUS_DAY = date(2026, 4, 12)
REPROCESS_DATES = (date(2026, 3, 16), date(2026, 4, 12))
# Salt of the card pseudonymization when the caller gives none; exports to
# third parties should pass a secret salt of their own.
DEFAULT_SALT = "transitlake"


@dataclass(frozen=True)
class Lake:
    """Roots of the Silver, quarantine and Gold areas of one deployment."""

    silver: str
    quarantine: str
    gold: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Lake":
        area = fresh_dir(spark, job)
        return cls(f"{area}/silver", f"{area}/quarantine", f"{area}/gold")


def _silver_gps(layers: Layers, lake: Lake) -> DataFrame:
    like = layers.gps_silver
    return read_partitioned(layers.spark, f"{lake.silver}/gps_onibus", like.schema, like.columns)


def _silver_taps(layers: Layers, lake: Lake) -> DataFrame:
    like = layers.taps_silver
    return read_partitioned(layers.spark, f"{lake.silver}/catracas", like.schema, like.columns)


def build_marts(layers: Layers, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Both Gold marts computed from the Silver tables written in ``lake``."""
    kpi = fleet.daily_line_kpi(fleet.vehicle_day_stats(gps.stage_gps(_silver_gps(layers, lake))),
                               layers.now)
    hourly = demand.hourly_station_demand(
        demand.passengers_by_hour(taps.stage_taps(_silver_taps(layers, lake))), layers.now)
    return kpi, hourly


def register_views(spark: SparkSession, layers: Layers, lake: Lake) -> None:
    """Publish the staging and intermediate models over the written Silver
    tables as temporary views, for ad-hoc SQL next to the Gold tables."""
    stg_gps = gps.stage_gps(_silver_gps(layers, lake))
    stg_taps = taps.stage_taps(_silver_taps(layers, lake))
    stg_gps.createOrReplaceTempView("stg_gps_onibus")
    stg_taps.createOrReplaceTempView("stg_catracas")
    demand.passengers_by_hour(stg_taps).createOrReplaceTempView("int_passageiros_por_hora")


def checks_over(layers: Layers, lake: Lake, kpi: DataFrame, hourly: DataFrame) -> DataFrame:
    """The 26 declared checks over persisted Silver staging and the marts."""
    return run_checks({
        "stg_gps_onibus": gps.stage_gps(_silver_gps(layers, lake)),
        "stg_catracas": taps.stage_taps(_silver_taps(layers, lake)),
        KPI_TABLE: kpi, DEMAND_TABLE: hourly,
    })


def run_nightly(layers: Layers, lake: Lake) -> DataFrame:
    """The full nightly batch; returns the cleaning counters of the run.

    Both sources go Bronze to Silver, both marts are rebuilt as new Gold
    versions and published under their names for SQL, and the 26 checks run
    over the persisted results and are recorded next to Gold.  As in the
    original batch, failing checks are recorded but do not stop the run;
    :func:`gated_publish` is the blocking variant.
    """
    spark = layers.spark
    runs = [clean_gps_source(layers, lake.silver, lake.quarantine),
            clean_taps_source(layers, lake.silver, lake.quarantine)]
    kpi, hourly = build_marts(layers, lake)
    kpi_path = write_version(kpi, lake.gold, KPI_TABLE, kpi_order())
    demand_path = write_version(hourly, lake.gold, DEMAND_TABLE, demand_order())
    publish(spark, KPI_TABLE, kpi_path, lake.gold)
    publish(spark, DEMAND_TABLE, demand_path, lake.gold)
    register_views(spark, layers, lake)
    results = checks_over(layers, lake, spark.read.parquet(kpi_path),
                          spark.read.parquet(demand_path))
    results.withColumn("_checked_at", F.lit(layers.now).cast("timestamp")) \
        .write.mode("append").parquet(f"{lake.gold}/_check_results")
    return metrics_frame(spark, runs)


def nightly_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly batch into a fresh lake and return its counters."""
    return run_nightly(Layers(spark, tables_dir), Lake.fresh(spark, "nightly_full_run"))


def gold_table_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a full run, the published Gold tables and their row counts."""
    nightly_full_run(spark, tables_dir)
    return gold_catalog(spark, [KPI_TABLE, DEMAND_TABLE])


def gated_publish(layers: Layers, lake: Lake) -> DataFrame:
    """Publish each mart only when all of its declared checks pass.

    Candidates are written as new versions first and checked as persisted;
    a passing candidate becomes the published version in one catalog
    change, a failing one is never published and the previous version stays.
    """
    spark = layers.spark
    kpi, hourly = build_marts(layers, lake)
    paths = {KPI_TABLE: write_version(kpi, lake.gold, KPI_TABLE, kpi_order()),
             DEMAND_TABLE: write_version(hourly, lake.gold, DEMAND_TABLE, demand_order())}
    results = checks_over(layers, lake, spark.read.parquet(paths[KPI_TABLE]),
                          spark.read.parquet(paths[DEMAND_TABLE]))
    return publish_passing(spark, paths, results, lake.gold)


def publish_passing(spark: SparkSession, candidates: dict[str, str],
                    results: DataFrame, gold_root: str | None = None) -> DataFrame:
    """Publish each candidate version whose own checks all passed.

    ``candidates`` maps a mart name to its written version folder;
    ``results`` are check rows whose ``model`` names the mart.  Returns one
    row per mart with its failed-check count and whether it was published.
    """
    failed = {r["model"]: r["n"] for r in results.filter(~F.col("passed"))
              .groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for table, path in candidates.items():
        n = int(failed.get(table, 0))
        if n == 0:
            publish(spark, table, path, gold_root)
        rows.append((table, n, n == 0))
    return spark.createDataFrame(rows, "table_name string, checks_failed bigint, published boolean")


def gated_gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both sources, then publish each mart only if its checks pass."""
    layers = Layers(spark, tables_dir)
    lake = Lake.fresh(spark, "gated_gold_publish")
    clean_gps_source(layers, lake.silver, lake.quarantine)
    clean_taps_source(layers, lake.silver, lake.quarantine)
    return gated_publish(layers, lake)


def rebuild_gps_dates(layers: Layers, lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Rebuild the Silver GPS partitions of ``dates`` from all Bronze.

    Copies of one reading share their instant and therefore their date, so
    keeping only raw rows whose parsed instant falls on a chosen date before
    dedup gives exactly the full job's rows for those dates, while the
    shuffle carries only those dates.  Other partitions are not touched; a
    chosen date that yields no rows ends up empty.
    """
    wanted = [F.lit(d) for d in dates]
    raw = layers.raw("bus_positions")
    subset = raw.filter(F.to_date(parse_instant("timestamp")).isin(*wanted))
    tagged = gps.tag_gps(subset)
    vehicles = layers.raw("vehicles")
    out = clean_to_silver(layers.spark, tagged,
                          lambda t: gps.silver_from_tagged(t, vehicles, layers.now),
                          gps.quarantine_from_tagged, f"{lake.silver}/gps_onibus",
                          f"{lake.quarantine}/gps_onibus_reprocessed", "gps_onibus",
                          counts_outliers=True)
    missing = [d.isoformat() for d in dates if d not in set(out.dates)]
    empty_partitions(layers.spark, f"{lake.silver}/gps_onibus", layers.gps_silver.schema, missing)
    return _silver_gps(layers, lake).filter(F.col("data").isin(*wanted))


def reprocess_silver_dates(spark: SparkSession, tables_dir: str,
                           dates: Sequence[date] = REPROCESS_DATES) -> DataFrame:
    """Rebuild chosen Silver GPS dates over an existing Silver table.

    Builds the full Silver table first, then rebuilds ``dates`` in place and
    returns the rows of those partitions.
    """
    layers = Layers(spark, tables_dir)
    lake = Lake.fresh(spark, "reprocess_silver_dates")
    clean_gps_source(layers, lake.silver, lake.quarantine)
    return rebuild_gps_dates(layers, lake, dates)


def run_previous_day(layers: Layers, lake: Lake, day: date) -> DataFrame:
    """Rebuild one day of Silver GPS and its KPI rows; return those rows.

    The Silver partition of ``day`` is rewritten from all Bronze; the KPI
    rows of ``day`` are recomputed from it (the Silver read prunes to that
    partition) and a new Gold version is published holding the published
    version's other days unchanged, whichever lake that lies in, plus the new
    rows.
    """
    spark = layers.spark
    rebuild_gps_dates(layers, lake, [day])
    silver_day = _silver_gps(layers, lake).filter(F.col("data") == F.lit(day))
    fresh = fleet.daily_line_kpi(fleet.vehicle_day_stats(gps.stage_gps(silver_day)), layers.now)
    current = published_location(spark, KPI_TABLE)
    if current is not None:
        others = spark.read.parquet(current).filter(F.col("data") != F.lit(day)) \
            .select(*fleet.KPI_COLUMNS)
        version = fresh.unionByName(others)
    else:
        version = fresh
    path = write_version(version, lake.gold, KPI_TABLE, kpi_order())
    publish(spark, KPI_TABLE, path, lake.gold)
    return spark.read.parquet(path).filter(F.col("data") == F.lit(day)).select(*fleet.KPI_COLUMNS)


def nightly_previous_day_run(spark: SparkSession, tables_dir: str,
                             day: date = PREVIOUS_DAY) -> DataFrame:
    """Incremental run for one day; the published KPI mart keeps its other days.

    Returns that day's KPI rows.
    """
    return run_previous_day(Layers(spark, tables_dir),
                            Lake.fresh(spark, "nightly_previous_day_run"), day)


def land_gps_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw GPS row as JSON under its landing-time folders; read back."""
    layers = Layers(spark, tables_dir)
    root = fresh_dir(spark, "land_gps_bronze")
    payload = [f.name for f in GPS_EVENT.fields]
    events = layers.raw("bus_positions").select(*payload, *landing_columns("_file"))
    land_bronze_json(events, root, "gps_onibus", payload)
    return read_landed_json(spark, root, "gps_onibus", GPS_EVENT)


def pseudonymize_cards(spark: SparkSession, tables_dir: str,
                       salt: str = DEFAULT_SALT) -> DataFrame:
    """Taps with the card id replaced by a salted SHA-256 token."""
    taps_raw = Layers(spark, tables_dir).raw("turnstile_taps")
    return taps_raw.select("event_id", "_file", "_pos",
                           salted_sha256("card_hash", salt).alias("card_token"))
