"""Bus GPS: Bronze to Silver cleaning, staging view and speed policies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.contracts import GPS, SPEED_OUTLIER_KMH
from transitlake.functions import parse_instant
from transitlake.operators.cleaning import (
    REJECT, Copies, add_lineage, first_failure, invalid_coordinates, flag_first_copy, missing_any,
    passed, rejected)

RAW_COLUMNS = (*GPS.payload, "_file", "_pos")
SILVER_COLUMNS = (
    "vehicle_id", "line_id", "direction", "lat", "lon", "speed_kmh", "occupancy_pct",
    "engine_on", "door_open", "status", "timestamp", "schema_version", "is_outlier",
    "tipo", "capacidade", "_processed_at", "_source", "data",
)
STAGING_COLUMNS = (
    "vehicle_id", "line_id", "direction", "lat", "lon", "speed_kmh", "occupancy_pct",
    "is_outlier", "status", "event_ts", "event_date", "vehicle_type", "vehicle_capacity",
    "_processed_at", "_source",
)
INSTANT = "_instant"


def tag_gps(raw: DataFrame, copies: Copies = flag_first_copy) -> DataFrame:
    """Tag raw readings with their first failed rule.

    Order: missing required field, unparsable time, repeat of an earlier
    reading of the same vehicle and instant (keep-first by file and
    position), coordinates out of range.  Adds the parsed ``_instant``.

    ``copies`` may replace the keep-first rule's search where less than a flag on
    every row is needed.
    """
    df = raw.withColumn(INSTANT, parse_instant("timestamp"))
    missing = missing_any(df, GPS.required)
    bad_time = F.col(INSTANT).isNull()
    eligible = ~missing & ~bad_time
    df = copies(df, ["vehicle_id", INSTANT], eligible)
    return df.withColumn(REJECT, first_failure([
        ("missing_required", missing),
        ("bad_timestamp", bad_time),
        ("duplicate", ~F.col("_first")),
        ("bad_coordinates", invalid_coordinates()),
    ]))


def silver_from_tagged(tagged: DataFrame, vehicles: DataFrame,
                       processed_at: datetime) -> DataFrame:
    """Silver rows: passing readings, outlier flag, fleet type and capacity.

    The fleet registry is joined by exact ``vehicle_id``; unknown vehicles
    keep null type and capacity.  Spark broadcasts the registry when its
    size is under the broadcast threshold and shuffles otherwise.
    """
    fleet = vehicles.select("vehicle_id", "tipo", "capacidade")
    df = (passed(tagged)
          .withColumn("timestamp", F.col(INSTANT))
          .withColumn("is_outlier", F.col("speed_kmh") > F.lit(SPEED_OUTLIER_KMH))
          .join(fleet, "vehicle_id", "left"))
    df = add_lineage(df, GPS.source, processed_at)
    return df.withColumn("data", F.to_date("timestamp")).select(*SILVER_COLUMNS)


def quarantine_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected raw readings with the first rule each failed."""
    return rejected(tagged, RAW_COLUMNS)


def clean_gps(raw: DataFrame, vehicles: DataFrame, processed_at: datetime) -> DataFrame:
    """Bronze GPS readings to Silver rows in one plan."""
    return silver_from_tagged(tag_gps(raw), vehicles, processed_at)


def stage_gps(silver: DataFrame) -> DataFrame:
    """Typed, renamed staging view of Silver GPS with event time and date."""
    return (silver
            .filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
            .select(
                "vehicle_id", "line_id", "direction", "lat", "lon",
                F.col("speed_kmh").cast("double").alias("speed_kmh"),
                F.col("occupancy_pct").cast("int").alias("occupancy_pct"),
                F.col("is_outlier").cast("boolean").alias("is_outlier"),
                "status",
                F.col("timestamp").alias("event_ts"),
                F.to_date("timestamp").alias("event_date"),
                F.col("tipo").alias("vehicle_type"),
                F.col("capacidade").cast("int").alias("vehicle_capacity"),
                "_processed_at", "_source"))


def negative_speed(silver: DataFrame, mode: str = "flag") -> DataFrame:
    """Opt-in lower bound on speed, applied after all cleaning rules.

    ``flag`` adds ``negative_speed`` (speed below zero) to every row;
    ``drop`` removes those rows and returns the rest unchanged.
    """
    neg = F.col("speed_kmh") < 0
    if mode == "flag":
        return silver.withColumn("negative_speed", neg)
    if mode == "drop":
        return silver.filter(~F.coalesce(neg, F.lit(False)))
    raise ValueError(f"mode must be 'flag' or 'drop', not {mode!r}")
