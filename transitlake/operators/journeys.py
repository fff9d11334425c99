"""Door-to-door journeys: trips of one card joined by short transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.sequences import with_neighbours, with_running_counts

TRANSFER_MINUTES = 30


def multimodal_journeys(silver_trips_df: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
                        ) -> DataFrame:
    """One row per journey over all modes.

    A trip continues the journey of the card's trip before it when it departs
    0 to ``transfer_minutes`` minutes after that one's arrival.  Trips without a
    card or a time, and those that arrive before they depart, take no part.
    """
    order = ["departure_ts", "trip_id"]
    rides = silver_trips_df.filter(
        F.col("card_hash").isNotNull() & (F.col("arrival_ts") >= F.col("departure_ts"))).select(
        "card_hash", *order, "arrival_ts", "modal", "origin_stop_id", "dest_stop_id", "fare_paid")
    rides = with_neighbours(rides, "card_hash", order, ["arrival_ts"], F.to_date("departure_ts"))
    wait = F.timestamp_diff("MICROSECOND", F.col("_prev.arrival_ts"), F.col("departure_ts"))
    rides = rides.withColumn("_wait", F.when(
        wait.between(0, transfer_minutes * 60_000_000), wait)).drop("_prev", "_next")
    rides = with_running_counts(rides, "card_hash", order, {"_journey": F.col("_wait").isNull()})
    leg = F.struct(*order, "arrival_ts", "modal", "origin_stop_id", "dest_stop_id")
    modes = F.transform(F.array_sort(F.collect_list(F.struct(*order, "modal"))),
                        lambda step: step["modal"])
    return (rides.groupBy("card_hash", "_journey")
            .agg(F.min(leg).alias("_first"), F.max(leg).alias("_last"),
                 F.count(F.lit(1)).alias("etapas"), F.array_join(modes, ">").alias("modais"),
                 F.coalesce(F.sum("_wait"), F.lit(0)).alias("_wait"),
                 F.coalesce(F.sum("fare_paid"), F.lit(0)).cast("decimal(16,2)")
                 .alias("tarifa_total"))
            .select("card_hash", F.col("_first.trip_id").alias("viagem_inicial"),
                    F.col("_first.departure_ts").alias("inicio_ts"),
                    F.col("_last.arrival_ts").alias("fim_ts"), "etapas", "modais",
                    F.col("_first.origin_stop_id").alias("origem"),
                    F.col("_last.dest_stop_id").alias("destino"),
                    (F.col("_wait") / F.lit(60_000_000.0)).alias("espera_min"), "tarifa_total"))
