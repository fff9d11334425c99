"""Turnstile taps: Bronze to Silver cleaning and staging view."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.contracts import TAP_DIRECTIONS, TAPS
from transitlake.functions import parse_instant
from transitlake.operators.cleaning import (
    REJECT, Copies, add_lineage, first_failure, flag_first_copy, missing_any, passed, rejected)

RAW_COLUMNS = (*TAPS.payload, "_file", "_pos")
SILVER_COLUMNS = (
    "event_id", "gate_id", "station_id", "direction", "card_type", "card_hash",
    "fare_paid", "timestamp", "schema_version", "_processed_at", "_source", "data",
)
STAGING_COLUMNS = (
    "event_id", "gate_id", "station_id", "direction", "card_type", "card_hash",
    "fare_paid", "event_ts", "event_date", "_processed_at", "_source",
)
INSTANT = "_instant"


def bad_fare() -> Column:
    """Fare null, NaN or negative (zero fares are valid)."""
    fare = F.col("fare_paid")
    return fare.isNull() | F.isnan(fare) | (fare < 0)



def tag_taps(raw: DataFrame, copies: Copies = flag_first_copy) -> DataFrame:
    """Tag raw taps with their first failed rule.

    Order: missing required field, unparsable time, repeat of an earlier
    event id (the first copy wins even if it fails a later rule), direction
    not exactly ENTRY or EXIT, fare null, NaN or negative.

    ``copies`` may replace the keep-first rule's search where less than a flag on
    every row is needed.
    """
    df = raw.withColumn(INSTANT, parse_instant("timestamp"))
    missing = missing_any(df, TAPS.required)
    bad_time = F.col(INSTANT).isNull()
    df = copies(df, ["event_id"], ~missing & ~bad_time)
    return df.withColumn(REJECT, first_failure([
        ("missing_required", missing),
        ("bad_timestamp", bad_time),
        ("duplicate", ~F.col("_first")),
        ("bad_direction", ~F.col("direction").isin(*TAP_DIRECTIONS)),
        ("bad_fare", bad_fare()),
    ]))


def silver_from_tagged(tagged: DataFrame, processed_at: datetime) -> DataFrame:
    """Silver rows: passing taps with the parsed instant and its UTC date."""
    df = passed(tagged).withColumn("timestamp", F.col(INSTANT))
    df = add_lineage(df, TAPS.source, processed_at)
    return df.withColumn("data", F.to_date("timestamp")).select(*SILVER_COLUMNS)


def quarantine_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected raw taps with the first rule each failed."""
    return rejected(tagged, RAW_COLUMNS)


def clean_taps(raw: DataFrame, processed_at: datetime) -> DataFrame:
    """Bronze taps to Silver rows in one plan."""
    return silver_from_tagged(tag_taps(raw), processed_at)


def stage_taps(silver: DataFrame) -> DataFrame:
    """Staging view of Silver taps: decimal fare, event time and date."""
    return (silver
            .filter(F.col("event_id").isNotNull() & F.col("station_id").isNotNull()
                    & F.col("card_hash").isNotNull()
                    & F.col("direction").isin(*TAP_DIRECTIONS))
            .select(
                "event_id", "gate_id", "station_id", "direction", "card_type", "card_hash",
                F.col("fare_paid").cast("decimal(6,2)").alias("fare_paid"),
                F.col("timestamp").alias("event_ts"),
                F.to_date("timestamp").alias("event_date"),
                "_processed_at", "_source"))
