"""Bronze-to-Silver cleaning jobs and their run counters.

One job per source: tag every raw row with its first failed rule, stage
the tagged rows once as Parquet in the shared checkpoint folder (the dedup
shuffle is not repeated and the lineage is cut, so a lost executor only
recomputes from the staged files), then write Silver, write the quarantine
and count.  The staged rows are deleted at the end of the run.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators import bikes, gps, taps
from transitlake.operators.cleaning import REJECT
from transitlake.operators.quality import (
    METRIC_COLUMNS, quality_rate, reject_alerts, run_counters)
from transitlake.plans.layers import Layers
from transitlake.session import fresh_dir
from transitlake.sources.silver import read_partitioned, write_partitioned
from transitlake.sources.staging import temporary_table

METRICS_SCHEMA = T.StructType(
    [T.StructField("fonte", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in METRIC_COLUMNS[1:-1]]
    + [T.StructField("duracao_s", T.DoubleType())])


@dataclass(frozen=True)
class CleaningOutput:
    """Where one cleaning run wrote, and what it counted."""

    silver_path: str
    quarantine_path: str
    counters: dict
    dates: tuple = ()


def clean_to_silver(spark: SparkSession, tagged: DataFrame,
                    to_silver: Callable[[DataFrame], DataFrame],
                    to_quarantine: Callable[[DataFrame], DataFrame],
                    silver_path: str, quarantine_path: str, fonte: str,
                    counts_outliers: bool = False) -> CleaningOutput:
    """Run one source's cleaning: Silver, quarantine and counters.

    Silver replaces only the dates present in this run; a failed write
    commits nothing, so no partial dates are left behind.
    """
    started = time.monotonic()
    with temporary_table(tagged, f"tagged_{fonte}") as rows:
        write_partitioned(to_silver(rows), silver_path)
        to_quarantine(rows).write.mode("overwrite").option("compression", "snappy") \
            .parquet(quarantine_path)
        # One pass for the counters and the dates written; the date set is bounded
        # by the calendar, not by the rows.
        written = F.collect_set(F.when(F.col(REJECT).isNull(), F.to_date("_instant")))
        row = run_counters(rows, fonte, counts_outliers, _dates=written).first().asDict()
    dates = tuple(sorted(row.pop("_dates")))
    counters = row
    counters["duracao_s"] = float(time.monotonic() - started)
    out = CleaningOutput(silver_path, quarantine_path, counters, dates)
    metrics_frame(spark, [out]).coalesce(1).write.mode("append").json(metrics_path(silver_path))
    return out


def metrics_path(silver_path: str) -> str:
    """Where the counters of the runs that wrote a Silver table are kept."""
    root, _, table = silver_path.rpartition("/")
    return f"{root}/_metricas/{table}"


def clean_gps_source(layers: Layers, silver_root: str, quarantine_root: str) -> CleaningOutput:
    vehicles = layers.raw("vehicles")
    return clean_to_silver(
        layers.spark, layers.gps_tagged,
        lambda t: gps.silver_from_tagged(t, vehicles, layers.now), gps.quarantine_from_tagged,
        f"{silver_root}/gps_onibus", f"{quarantine_root}/gps_onibus", "gps_onibus",
        counts_outliers=True)


def clean_taps_source(layers: Layers, silver_root: str, quarantine_root: str) -> CleaningOutput:
    return clean_to_silver(
        layers.spark, layers.taps_tagged,
        lambda t: taps.silver_from_tagged(t, layers.now), taps.quarantine_from_tagged,
        f"{silver_root}/catracas", f"{quarantine_root}/catracas", "catracas")


def clean_bikes_source(layers: Layers, silver_root: str, quarantine_root: str) -> CleaningOutput:
    return clean_to_silver(
        layers.spark, layers.bikes_tagged,
        lambda t: bikes.silver_from_tagged(t, layers.now), bikes.quarantine_from_tagged,
        f"{silver_root}/bikes_iot", f"{quarantine_root}/bikes_iot", "bikes_iot")


def metrics_frame(spark: SparkSession, runs: list[CleaningOutput]) -> DataFrame:
    """Counters of cleaning runs as a DataFrame, one row per source."""
    rows = [tuple(r.counters[c] for c in METRIC_COLUMNS) for r in runs]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def _areas(spark: SparkSession, job: str) -> tuple[str, str]:
    area = fresh_dir(spark, job)
    return f"{area}/silver", f"{area}/quarantine"


def _read_silver(spark: SparkSession, out: CleaningOutput, like: DataFrame) -> DataFrame:
    return read_partitioned(spark, out.silver_path, like.schema, like.columns)


def _read_quarantine(spark: SparkSession, out: CleaningOutput, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(out.quarantine_path).select(*like.columns)


# Jobs taking (spark, tables_dir)

def gps_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw bus GPS into the Silver table and return the written rows."""
    layers = Layers(spark, tables_dir)
    out = clean_gps_source(layers, *_areas(spark, "gps_silver"))
    return _read_silver(spark, out, layers.gps_silver)


def gps_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw bus GPS and return the quarantined rows with their reason."""
    layers = Layers(spark, tables_dir)
    out = clean_gps_source(layers, *_areas(spark, "gps_quarantine"))
    return _read_quarantine(spark, out, gps.quarantine_from_tagged(layers.gps_tagged))


def taps_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw turnstile taps into the Silver table and return the written rows."""
    layers = Layers(spark, tables_dir)
    out = clean_taps_source(layers, *_areas(spark, "taps_silver"))
    return _read_silver(spark, out, layers.taps_silver)


def taps_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw taps and return the quarantined rows with their reason."""
    layers = Layers(spark, tables_dir)
    out = clean_taps_source(layers, *_areas(spark, "taps_quarantine"))
    return _read_quarantine(spark, out, taps.quarantine_from_tagged(layers.taps_tagged))


def bikes_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw bike telemetry into Silver and return the written rows."""
    layers = Layers(spark, tables_dir)
    out = clean_bikes_source(layers, *_areas(spark, "bikes_silver"))
    return _read_silver(spark, out, layers.bikes_silver)


def cleaning_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both Bronze-to-Silver jobs and return their counters."""
    layers = Layers(spark, tables_dir)
    silver_root, quarantine_root = _areas(spark, "cleaning_run")
    runs = [clean_gps_source(layers, silver_root, quarantine_root),
            clean_taps_source(layers, silver_root, quarantine_root)]
    return metrics_frame(spark, runs)


def cleaning_counts(layers: Layers) -> DataFrame:
    """Run counters of both sources computed from the cleaning rules alone,
    without writing (no duration: nothing runs)."""
    gps_counts = run_counters(layers.gps_tagged, "gps_onibus", counts_outliers=True)
    taps_counts = run_counters(layers.taps_tagged, "catracas", counts_outliers=False)
    return gps_counts.unionByName(taps_counts).withColumn(
        "duracao_s", F.lit(None).cast("double")).select(*METRIC_COLUMNS)


def cleaning_quality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Bronze rows of both sources that reached Silver, vs. 99%."""
    return quality_rate(cleaning_counts(Layers(spark, tables_dir)))


def source_reject_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources whose cleaning rejected more than 5% of their rows."""
    return reject_alerts(cleaning_counts(Layers(spark, tables_dir)))


def gps_negative_speed_policy(spark: SparkSession, tables_dir: str,
                              mode: str = "flag") -> DataFrame:
    """Silver GPS with the opt-in negative-speed rule (flag by default)."""
    return gps.negative_speed(Layers(spark, tables_dir).gps_silver, mode)


def silver_table_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """First n Silver GPS rows by time, then vehicle."""
    cols = ["vehicle_id", "line_id", "timestamp", "speed_kmh", "occupancy_pct", "status",
            "is_outlier", "data"]
    return (Layers(spark, tables_dir).gps_silver.select(*cols)
            .orderBy(F.col("timestamp").asc(), F.col("vehicle_id").asc()).limit(n))
