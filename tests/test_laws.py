"""Laws the jobs promise, checked on real tables, and independence of results
from the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlake.operators import demand, trips
from transitlake.plans.layers import Layers


def _rows(df, drop=("_processed_at", "_dbt_updated_at")):
    return sorted(map(tuple, df.select(*[c for c in df.columns if c not in drop]).collect()),
                  key=str)


def test_every_raw_row_lands_once(spark, sf001):
    layers = Layers(spark, sf001)
    for tagged, raw in ((layers.gps_tagged, "bus_positions"), (layers.taps_tagged, "turnstile_taps"),
                        (layers.bikes_tagged, "bike_telemetry")):
        counts = tagged.groupBy(F.col("_reject_reason").isNull().alias("kept")).count().collect()
        assert sum(r["count"] for r in counts) == layers.raw(raw).count()
    silver = layers.gps_silver
    assert silver.count() == silver.select("vehicle_id", "timestamp").distinct().count()
    assert layers.taps_silver.count() == layers.taps_silver.select("event_id").distinct().count()


def test_demand_laws(spark, sf001):
    layers = Layers(spark, sf001)
    mart = layers.demand
    assert mart.filter(F.col("entradas") + F.col("saidas") != F.col("total_validacoes")).count() == 0
    unique = demand.station_hour_unique_cards(layers.taps_staging)
    joined = unique.join(mart, ["estacao", "data", "hora_do_dia"])
    assert joined.count() == mart.count()
    assert joined.filter(F.col("cartoes_distintos") > F.col("passageiros_unicos")).count() == 0


def test_trip_fact_laws(spark, sf001):
    layers = Layers(spark, sf001)
    silver = layers.trips_silver
    counted = trips.daily_trip_counts(silver).agg(F.sum("viagens")).first()[0]
    assert counted == silver.count() == silver.select("trip_id").distinct().count()
    per_day = trips.intermodal_card_usage(silver).groupBy("trip_date").agg(F.sum("cartoes").alias("n"))
    cards = (silver.filter(F.col("card_hash").isNotNull()).groupBy("trip_date")
             .agg(F.count_distinct("card_hash").alias("n")))
    assert _rows(per_day) == _rows(cards)
    otp = layers.trip_otp
    assert otp.filter((F.col("modal") != "onibus") & (F.col("otp_pct") != 0)).count() == 0
    assert otp.agg(F.sum("total_viagens")).first()[0] == silver.count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            layers = Layers(spark, sf001)
            results.append((_rows(layers.kpi), _rows(layers.demand), _rows(layers.trip_otp),
                            _rows(layers.bike_trips)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
