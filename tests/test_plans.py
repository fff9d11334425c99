"""Physical plans: no Python in the hot path, pruned scans, broadcast
dimensions, and a bounded top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from transitlake.operators import reports
from transitlake.plans import bikes, cleaning, marts, quality, trips, weather
from transitlake.plans.layers import Layers


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def kpi(spark, tables_dir):
    return Layers(spark, tables_dir).kpi


def demand(spark, tables_dir):
    return Layers(spark, tables_dir).demand


def monthly_report(spark, tables_dir):
    layers = Layers(spark, tables_dir)
    return reports.monthly_regulatory_report(layers.trip_delays, layers.revenue, layers.kpi)


LAZY_JOBS = [kpi, demand, marts.demand_heatmap,
             trips.daily_trip_otp, monthly_report, trips.enriched_trips,
             bikes.bike_station_availability, bikes.bike_rebalancing_score,
             weather.weather_delay_impact, quality.model_checks, quality.referential_integrity,
             cleaning.gps_negative_speed_policy]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_kpi_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(kpi(spark, sf0001))
    scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "vehicle_id" in ln
            and "speed_kmh" in ln][0]
    for unused in ("engine_on", "door_open", "schema_version", "direction"):
        assert unused not in scan


def test_fleet_and_schedule_are_broadcast(spark, sf0001):
    layers = Layers(spark, sf0001)
    assert "BroadcastHashJoin" in plan_of(layers.gps_silver)
    delay_plan = plan_of(trips.trip_schedule_delay(spark, sf0001))
    assert "BroadcastHashJoin" in delay_plan and "CartesianProduct" not in delay_plan \
        and "BroadcastNestedLoopJoin" not in delay_plan


@pytest.mark.parametrize("job", [bikes.bike_trips, bikes.bike_rebalancing_score],
                         ids=lambda j: j.__name__)
def test_bike_jobs_read_cleaned_telemetry_from_one_stored_table(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "bike_telemetry" not in plan and "_staged/bikes_silver" in plan


def test_cleaning_leaves_no_staged_copy(spark, sf0001):
    from pathlib import Path

    from transitlake.session import shared_dir
    cleaning.bikes_silver(spark, sf0001)
    staged = Path(shared_dir(spark).removeprefix("file:")) / "transitlake/_staged/tagged_bikes_iot"
    assert staged.exists() and not list(staged.iterdir())


def test_top_k_is_bounded(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(marts.top_otp_line_days(spark, sf0001))


def test_dedup_pre_aggregates_winners_without_a_window_per_key(spark, sf0001):
    plan = plan_of(Layers(spark, sf0001).gps_tagged)
    tree = plan.split("\n\n")[0]
    # The only window numbers the copies of one record, never a whole key.
    windows = [ln for ln in plan.splitlines() if "windowspecdefinition(" in ln]
    assert all("_file" in ln and "_pos" in ln for ln in windows)
    assert "Aggregate" in tree and "SortMergeJoin LeftOuter" in tree
    exchanges = [ln for ln in plan.splitlines() if "hashpartitioning(" in ln]
    assert exchanges and all("_k0" in ln for ln in exchanges)


def test_silver_date_filter_prunes_partitions(spark, sf0001, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from transitlake.sources.silver import read_partitioned, write_partitioned
    silver = Layers(spark, sf0001).gps_silver
    path = str(tmp_path / "silver")
    write_partitioned(silver, path)
    day = dt.date(2026, 3, 20)
    df = read_partitioned(spark, path, silver.schema, silver.columns).filter(F.col("data") == day)
    scan = [ln for ln in plan_of(df).splitlines() if ln.startswith("PartitionFilters")]
    assert scan and "data" in scan[0] and "2026-03-20" in scan[0]


def test_dedup_shuffles_whole_rows_once(spark, sf0001):
    plan = plan_of(Layers(spark, sf0001).gps_tagged)
    nodes = plan.split("\n\n")
    shuffles = [n for n in nodes if ") Exchange" in n.split("\n")[0] and "Arguments: hash" in n]
    assert len(shuffles) == 2 and sum("engine_on" in n for n in shuffles) == 1


def test_merge_shuffles_readings_once(spark, sf0001):
    from transitlake.plans.merge import DAY, GPS_FEED, _pick_versions
    raw = Layers(spark, sf0001).raw("bus_positions").withColumn(DAY, GPS_FEED.day())
    nodes = plan_of(_pick_versions(GPS_FEED, raw, 1000)).split("\n\n")
    shuffles = [n for n in nodes if ") Exchange" in n.split("\n")[0]]
    assert len(shuffles) == 1 and "engine_on" in shuffles[0]


@pytest.mark.parametrize("last", [False, True])
def test_kept_copies_are_the_flagged_ones(spark, last):
    from pyspark.sql import functions as F

    from transitlake.operators.cleaning import flag_first_copy, keep_first_copy
    rows = spark.range(400).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 31).alias("k"),
        (F.col("id") % 5).cast("string").alias("_file"), (F.col("id") % 11).alias("_pos"))
    # Rows equal in file and position are copies, so they hold the same values.
    rows = rows.withColumn("v", F.hash("k", "_file", "_pos"))
    ok = F.col("k").isNotNull() & (F.col("v") % 4 != 0)
    flagged = flag_first_copy(rows, ["k"], ok, last=last).filter("_first")
    kept = keep_first_copy(rows, ["k"], ok, last=last)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, flagged.collect()))
