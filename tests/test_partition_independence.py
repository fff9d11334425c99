"""Cleaning and incremental runs give the same rows however their input lies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlake.functions import parse_instant
from transitlake.operators import gps, weather
from transitlake.operators.cleaning import REJECT
from transitlake.operators.demand import demand_by_period
from transitlake.plans import runs
from transitlake.tables import read_table


def _kept(raw):
    kept = gps.tag_gps(raw).filter(F.col(REJECT).isNull())
    return kept.agg(F.count("*"), F.sum(F.xxhash64("_file", "_pos") % 1_000_003)).first()


def test_dedup_keeps_the_same_rows_after_any_shuffle(spark, sf001):
    raw = read_table(spark, sf001, "bus_positions")
    expected = _kept(raw)
    assert expected[0] > 0
    assert _kept(raw.repartition(7, "vehicle_id")) == expected
    assert _kept(raw.repartition(5)) == expected
    # Rows equal in file and position are copies, so dropping them changes nothing.
    assert _kept(raw.dropDuplicates(["_file", "_pos"])) == expected


def test_a_final_line_break_is_not_part_of_a_time(spark):
    rows = spark.createDataFrame([("2026-03-20T10:00:00",), ("2026-03-20T10:00:00\n",),
                                  ("2026-03-20T10:00:00\r",)], "t string")
    assert rows.filter(parse_instant("t").isNotNull()).count() == 1


@pytest.mark.parametrize("rain, value, expected", [
    ((0.0, 0.0, 0.0), (1.0, 2.0, 3.0), None),
    ((0.0, 1.0, 2.0), (5.0, 5.0, 5.0), None),
    ((1.0,), (5.0,), None),
    ((0.0, 1.0, 2.0), (4.0, 2.0, 0.0), -1.0),
])
def test_correlation_of_constant_and_known_series(spark, rain, value, expected):
    hours = [f"2026-03-20 {h:02d}:00:00" for h in range(len(rain))]
    frame = spark.createDataFrame(list(zip(hours, rain, value)), "h string, precip_mm double, v double")
    frame = frame.withColumn("hour_ts", F.to_timestamp("h"))
    row = weather.precipitation_impact(frame.select("hour_ts", "v"), "v", frame).first()
    assert row["horas"] == len(rain)
    assert row["correlacao"] == (None if expected is None else pytest.approx(expected))


def test_period_mean_just_below_a_tie_rounds_down(spark):
    demand = spark.range(20_000).select(
        F.lit("PICO").alias("periodo"), F.lit(1).cast("long").alias("total_validacoes"),
        F.when(F.col("id") < 9_999, 0.01).otherwise(0).cast("decimal(10,2)").alias("receita_total"))
    assert demand_by_period(demand).first()["receita_media"] == 0.0


def test_one_day_run_leaves_other_days_of_the_published_mart(spark, sf0001):
    runs.nightly_full_run(spark, sf0001).collect()
    columns = ["data", "linha", "tipo_veiculo", "total_leituras", "otp_pct"]
    before = {tuple(r) for r in spark.table(runs.KPI_TABLE).select(*columns).collect()}
    runs.nightly_previous_day_run(spark, sf0001).collect()
    after = {tuple(r) for r in spark.table(runs.KPI_TABLE).select(*columns).collect()}
    assert len({r[0] for r in before}) > 1
    assert after == before
