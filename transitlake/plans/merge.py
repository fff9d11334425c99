"""Merging new Bronze rows into a Silver table, whatever their order.

Which copy of a record counts depends on all copies ever seen.  So beside each
Silver table lies a table of its current versions: the raw row that counts for
each key, valid or not, with the place it was read from.  New rows compete
only with the versions of their own keys; the other versions of the dates they
touch are copied as they are.  All are cleaned by the same rules as in a full run,
and only those dates are written again.  The versions are written last, so a run
that fails midway can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.contracts import RAW_SCHEMAS
from transitlake.functions import parse_instant
from transitlake.operators import bikes, gps, taps, trips
from transitlake.operators.cleaning import REJECT, flag_eligible, keep_first_copy
from transitlake.sources.silver import empty_partitions, read_partitioned, write_partitioned
from transitlake.sources.staging import temporary_table

DAY = "_dia"
KEY = "_chave"
PART = "_parte"
# Rows of one date that stay together when a large date is split over tasks.
PART_ROWS = 100_000
# The partition of current versions without a date.
NO_DAY = date(1900, 1, 1)


def _event_day() -> Column:
    return F.to_date(parse_instant("timestamp"))


@dataclass(frozen=True)
class Feed:
    """How the rows of one source become a Silver table.

    ``moving_key`` names the key whose versions may lie on different dates; where it
    is unset, the key is the ``sender`` and the time of the event.  Rows without a
    ``day`` never count for a key and are left out.
    """

    source: str
    raw: str
    silver: str
    tag: Callable[..., DataFrame]
    day: Callable[[], Column] = _event_day
    by: str = "data"
    sender: str | None = None
    moving_key: str | None = None

    @property
    def raw_columns(self) -> list[str]:
        return RAW_SCHEMAS[self.raw].names

    def key_hash(self) -> Column:
        """Equal for all copies of a record."""
        if self.moving_key is not None:
            return F.xxhash64(self.moving_key)
        return F.xxhash64(self.sender, parse_instant("timestamp"))


GPS_FEED = Feed("gps_onibus", "bus_positions", "gps_onibus_clean", gps.tag_gps,
                sender="vehicle_id")
TAPS_FEED = Feed("catracas", "turnstile_taps", "catracas_clean", taps.tag_taps,
                 moving_key="event_id")
BIKES_FEED = Feed("bikes_iot", "bike_telemetry", "bikes_status_clean", bikes.tag_bikes,
                  sender="bike_id")
TRIPS_FEED = Feed("viagens", "trips", "viagens_clean", trips.tag_trips,
                  day=lambda: F.coalesce("trip_date", F.lit(NO_DAY)), by="trip_date",
                  moving_key="trip_id")


@dataclass(frozen=True)
class Merged:
    """What one merge took in and changed in the Silver table."""

    rows: int
    files: int
    added: int = 0
    changed: int = 0
    removed: int = 0


def read_versions(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Current versions: raw columns, the reason of a rejected one, and its date."""
    schema = T.StructType([*RAW_SCHEMAS[feed.raw].fields, T.StructField(REJECT, T.StringType()),
                           T.StructField(DAY, T.DateType())])
    return read_partitioned(spark, path, schema, schema.names)


def rejected_versions(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """The quarantine: records whose current version breaks a rule, with the reason."""
    return read_versions(spark, feed, path).filter(F.col(REJECT).isNotNull()).drop(DAY)


def _older_days(feed: Feed, fresh: DataFrame, stored: DataFrame) -> set[date]:
    """Dates of the stored versions of keys that can move and have new rows.

    Keys are looked up within the range of the new ones, which Parquet's statistics use.
    """
    if feed.moving_key is None or stored.isEmpty():
        return set()
    key = F.col(feed.moving_key)
    low, high = fresh.agg(F.min(key), F.max(key)).first()
    if low is None:
        return set()
    older = stored.filter(key.between(low, high)).join(
        fresh.select(feed.moving_key), feed.moving_key, "left_semi")
    return {r[DAY] for r in older.select(DAY).distinct().collect()}


def _pick_versions(feed: Feed, rows: DataFrame, largest_day: int) -> DataFrame:
    """The row that counts for each key, with the rows of a date in few partitions.

    Copies of a key that holds the event's time share a date, so one shuffle by date,
    and within large dates by key, serves both.  Other keys are compared first.
    """
    if feed.moving_key is not None:
        picked = feed.tag(rows, keep_first_copy).hint("rebalance", DAY)
    else:
        part = F.pmod(feed.key_hash(), F.lit(1 + largest_day // PART_ROWS))
        picked = feed.tag(rows.withColumn(PART, part).repartitionByRange(DAY, PART),
                          partial(keep_first_copy, within=(DAY, PART)))
    return picked.select(*feed.raw_columns, DAY)


def _count_changes(feed: Feed, picked: DataFrame, replaced: DataFrame) -> tuple[int, int, int]:
    """Keys that are new in Silver, have other values, or are no longer there."""
    values = F.struct(*[c for c in feed.raw_columns if c not in (feed.moving_key, "_file", "_pos")])

    def valid(rows: DataFrame, name: str) -> DataFrame:
        return rows.filter(F.col(REJECT).isNull()).select(feed.moving_key, values.alias(name))

    each = valid(picked, "now").unionByName(
        valid(replaced, "before"), allowMissingColumns=True).groupBy(feed.moving_key).agg(
            F.max("now").alias("now"), F.max("before").alias("before"))
    has_now, had = F.col("now").isNotNull(), F.col("before").isNotNull()
    return tuple(each.agg(F.count_if(has_now & ~had), F.count_if(has_now & had & (
        F.col("now") != F.col("before"))), F.count_if(~has_now & had)).first())


def _rows_by_day(versions: DataFrame) -> dict[date, tuple[int, int]]:
    """Versions and valid versions of each date."""
    return {day: (n, valid) for day, n, valid in versions.groupBy(DAY).agg(
        F.count("*"), F.count_if(F.col(REJECT).isNull())).collect()}


def merge_rows(feed: Feed, new: DataFrame, to_silver: Callable[[DataFrame], DataFrame],
               silver_path: str, versions_path: str, count_changes: bool = False) -> Merged:
    """Merge raw rows into the Silver table at ``silver_path``.

    Afterwards the table equals one cleaning of all rows merged so far, in any
    order and with any repeats.  Dates that no new row touches are not written.
    A date that lost its last row is emptied after the others are written, as one
    write can't do both; until then a reader may see its old rows.
    """
    spark = new.sparkSession
    stored = read_versions(spark, feed, versions_path)
    fresh = new.select(*feed.raw_columns, feed.day().alias(DAY))
    with temporary_table(fresh, f"new_{feed.source}") as fresh:
        per_day = dict(fresh.groupBy(DAY).count().collect())
        rows, files = sum(per_day.values()), fresh.agg(F.count_distinct("_file")).first()[0]
        per_day.pop(None, None)
        if not per_day:
            return Merged(rows, files)
        days = per_day.keys() | _older_days(feed, fresh, stored)
        old = stored.filter(F.col(DAY).isin(*days))
        before = _rows_by_day(old)
        fresh = fresh.filter(F.col(DAY).isNotNull())
        keys = fresh.select(feed.key_hash().alias(KEY))
        old = old.withColumn(KEY, feed.key_hash())
        replaced = old.join(keys, KEY, "left_semi").drop(KEY)
        kept = old.join(keys, KEY, "left_anti").select(*feed.raw_columns, DAY)
        rivals = fresh.unionByName(replaced.drop(REJECT)) if before else fresh
        with temporary_table(_pick_versions(feed, rivals, max(per_day.values())),
                             f"versions_{feed.source}") as picked:
            changes = _count_changes(feed, feed.tag(picked, flag_eligible), replaced) \
                if count_changes else ()
            tagged = feed.tag(picked.unionByName(kept) if before else picked, flag_eligible)
            after = _rows_by_day(tagged) if before else {}
            silver = to_silver(tagged)
            write_partitioned(silver, silver_path, by=feed.by, spread=False)
            empty_partitions(spark, silver_path, silver.schema, [
                day.isoformat() for day, (_, valid) in before.items()
                if valid and not after.get(day, (0, 0))[1]], by=feed.by)
            write_partitioned(tagged.select(*feed.raw_columns, REJECT, DAY), versions_path, by=DAY,
                              spread=False, compression="zstd")
            empty_partitions(spark, versions_path, stored.schema, [
                day.isoformat() for day in before.keys() - after.keys()], by=DAY)
    return Merged(rows, files, *changes)
