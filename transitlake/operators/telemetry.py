"""Bus trips of the ticketing system joined to the GPS readings sent on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.calendar import CITY_UTC_OFFSET_HOURS


def bus_trip_telemetry(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings, mean speed and highest occupancy of each bus trip.

    A reading belongs to every trip of its vehicle that was under way, on the
    city clock, at its time; outliers are left out.  Trips and readings meet by
    vehicle and hour: a trip stands once in each hour it touches, so no task
    holds more than an hour of one vehicle.  Trips that no reading confirms, or
    whose times or vehicle are missing or reversed, keep zero readings.
    """
    start, end = F.col("departure_ts"), F.col("arrival_ts")
    hours = F.when(start <= end, F.sequence(F.date_trunc("hour", start.cast("timestamp")),
                                            F.date_trunc("hour", end.cast("timestamp")),
                                            F.expr("INTERVAL 1 HOUR")))
    attributes = ["trip_id", "trip_date", "line_id", "vehicle_id"]
    spans = trips.filter(F.col("modal") == "onibus").select(
        *attributes, start.cast("timestamp").alias("_start"), end.cast("timestamp").alias("_end"),
        F.explode_outer(hours).alias("_hour"))
    local = F.col("event_ts") + F.make_interval(hours=F.lit(CITY_UTC_OFFSET_HOURS))
    sent = (readings.filter(~F.col("is_outlier"))
            .select(F.col("vehicle_id").alias("_vehicle"), F.col("line_id").alias("_line"),
                    "speed_kmh", "occupancy_pct", local.alias("_at"))
            .withColumn("_at_hour", F.date_trunc("hour", "_at")))
    on_the_way = ((F.col("vehicle_id") == F.col("_vehicle")) & (F.col("_hour") == F.col("_at_hour"))
                  & F.col("_at").between(F.col("_start"), F.col("_end")))
    return (spans.join(sent, on_the_way, "left").groupBy(*attributes).agg(
        F.count("_at").alias("leituras"),
        F.count_if(F.col("_line") == F.col("line_id")).alias("leituras_na_linha"),
        F.avg("speed_kmh").alias("velocidade_media_kmh"),
        F.max("occupancy_pct").alias("ocupacao_maxima_pct")))
