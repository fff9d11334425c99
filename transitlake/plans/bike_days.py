"""Bike rides and station availability kept current one day at a time.

A load reads the readings of its date and what the load before it left: the last
report of every bike, with the ride it was on.  That report stands in for the
bike's whole past, so rides run on over midnight and docked bikes stay counted.
Each load writes its own folders, the carried reports last; a load that failed,
or is repeated, writes them again, and readers go by the last date that is
complete.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators import bikes
from transitlake.sources.silver import read_partitioned
from transitlake.sources.staging import temporary_table

RIDES = (T.StructType().add("bike_id", "string").add("inicio_ts", "timestamp")
         .add("fim_ts", "timestamp").add("estacao_origem", "string")
         .add("estacao_destino", "string").add("duracao_min", "double").add("leituras", "long"))
HOURS = (T.StructType().add("station_id", "string").add("hour_ts", "timestamp")
         .add("bicicletas_disponiveis", "long"))
REPORTS = (T.StructType().add("bike_id", "string").add("timestamp", "timestamp")
           .add("station_id", "string").add("status", "string").add("battery_pct", "long"))
# A carried report also holds the ride that the bike was on, if any.
CARRIED = T.StructType([*REPORTS.fields, T.StructField("ride", RIDES)])
LOADED = "_carga"


@dataclass(frozen=True)
class BikeHistory:
    """Rides, hourly availability and carried reports under ``root``."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        stored = T.StructType([*schema.fields, T.StructField(LOADED, T.DateType())])
        return read_partitioned(self.spark, f"{self.root}/{name}", stored, stored.names)

    def _write(self, df: DataFrame, name: str, day: date) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{LOADED}={day}")

    def _last_load(self) -> date | None:
        return self._read("reports", CARRIED).agg(F.max(LOADED)).first()[0]

    def rides(self) -> DataFrame:
        """All rides so far; those still under way have no end."""
        last = self._last_load()
        under_way = (self._read("reports", CARRIED).filter(F.col(LOADED) == last)
                     .filter("ride IS NOT NULL").select("ride.*"))
        ended = self._read("rides", RIDES).filter(F.col(LOADED) <= last).drop(LOADED)
        return ended.unionByName(under_way)

    def availability(self) -> DataFrame:
        """Available bikes per station and hour so far."""
        return self._read("hours", HOURS).filter(F.col(LOADED) <= self._last_load()).drop(LOADED)

    def load(self, silver: DataFrame, day: date) -> None:
        """Add the readings that ``silver`` holds for ``day``.

        Dates come in order.  The last one may be loaded again, with the same
        result; an earlier one raises ``ValueError``.
        """
        reports = self._read("reports", CARRIED)
        loads = reports.groupBy(LOADED).agg(F.max("timestamp").alias("latest")).collect()
        if any(load[LOADED] > day for load in loads):
            raise ValueError(f"a later date than {day} is loaded already")
        before, latest = max(((r[LOADED], r.latest) for r in loads if r[LOADED] < day),
                             default=(None, None))
        carried = reports.filter(F.col(LOADED) == F.lit(before).cast("date")).drop(LOADED)
        today = silver.filter(F.col("data") == day).select(*REPORTS.names)
        readings = carried.unionByName(today, allowMissingColumns=True)
        with temporary_table(_in_order(readings), "bike_day") as readings:
            last_hour = readings.agg(F.date_trunc("hour", F.max("timestamp"))).first()[0]
            docked = bikes.hours_covered(readings, F.lit(last_hour))
            if latest is not None:
                # Hours that began by the last carried report are settled.
                docked = docked.filter(F.col("hour_ts") > F.lit(latest))
            self._write(bikes.count_available(docked), "hours", day)
            rides = _rides(readings)
            self._write(rides.filter("fim_ts IS NOT NULL"), "rides", day)
            under_way = rides.filter("fim_ts IS NULL").select(
                "bike_id", F.struct(*RIDES.names).alias("ride"))
            last = readings.filter("_next IS NULL").select(*REPORTS.names)
            self._write(last.join(under_way, "bike_id", "left"), "reports", day)

    def report(self, silver: DataFrame) -> DataFrame:
        """Readings, rides begun, ended and under way, and docked bike-hours per date."""
        rides = self.rides()
        parts = {"leituras": silver.select("data", F.lit(1).alias("n")),
                 "viagens_iniciadas": rides.select(F.to_date("inicio_ts").alias("data"),
                                                   F.lit(1).alias("n")),
                 "viagens_encerradas": rides.filter("fim_ts IS NOT NULL").select(
                     F.to_date("fim_ts").alias("data"), F.lit(1).alias("n")),
                 "bicicletas_hora": self.availability().select(
                     F.to_date("hour_ts").alias("data"), F.col("bicicletas_disponiveis").alias("n"))}
        figures = None
        for name, part in parts.items():
            sums = part.groupBy("data").agg(F.sum("n").alias(name))
            figures = sums if figures is None else figures.join(sums, "data", "left")
        figures = figures.fillna(0)
        so_far = Window.orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return figures.select(
            "data", "leituras", "viagens_iniciadas", "viagens_encerradas",
            F.sum(F.col("viagens_iniciadas") - F.col("viagens_encerradas")).over(so_far)
            .alias("viagens_em_curso"), "bicicletas_hora")


def _in_order(readings: DataFrame) -> DataFrame:
    """Add each reading's neighbours and the number of the ride it may belong to.

    A bike has the readings of one day here, and one from before.
    """
    past = Window.partitionBy("bike_id").orderBy("timestamp")
    in_use = F.coalesce(F.lower("status") == "in_use", F.lit(False))
    return readings.withColumns({
        "_in_use": in_use, "_from": F.lag("station_id").over(past),
        "_next": F.lead("timestamp").over(past), "_to": F.lead("station_id").over(past),
        "_run": F.count_if(~in_use).over(past)})


def _rides(readings: DataFrame) -> DataFrame:
    """Rides of the ordered readings.

    One that began on an earlier day starts at the carried report, whose ride
    gives its true beginning and already counts that report.
    """
    first, last = F.min_by(F.struct("timestamp", "_from", "ride"), "timestamp"), F.max_by(
        F.struct("_next", "_to"), "timestamp")
    runs = readings.filter("_in_use").groupBy("bike_id", "_run").agg(
        first.alias("a"), last.alias("b"), F.count("*").alias("n"))
    begun = F.col("a.ride").isNotNull()
    start, end = F.coalesce("a.ride.inicio_ts", "a.timestamp"), F.col("b._next")
    return runs.select(
        "bike_id", start.alias("inicio_ts"), end.alias("fim_ts"),
        F.when(begun, F.col("a.ride.estacao_origem")).otherwise(F.col("a._from"))
        .alias("estacao_origem"), F.col("b._to").alias("estacao_destino"),
        bikes.minutes_between(start, end).alias("duracao_min"),
        (F.col("n") + F.when(begun, F.col("a.ride.leituras") - 1).otherwise(0)).alias("leituras"))
