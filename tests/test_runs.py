"""Whole runs: reruns leave other dates alone, gating keeps the old version."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from transitlake.operators import fleet
from transitlake.plans.layers import Layers
from transitlake.plans.cleaning import clean_gps_source
from transitlake.plans.quality import DEMAND_TABLE, KPI_TABLE
from transitlake.plans.runs import (
    Lake, publish_passing, rebuild_gps_dates, run_nightly, run_previous_day)
from transitlake.sources.gold import open_gold, published_location, write_version


def _lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "silver"), str(tmp_path / "quarantine"), str(tmp_path / "gold"))


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[os.path.relpath(p, folder)] = os.path.getmtime(p)
    return out


def _rows(df, drop=("_processed_at", "_dbt_updated_at")):
    cols = [c for c in df.columns if c not in drop]
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_reprocess_touches_only_chosen_dates(spark, sf0001, tmp_path):
    layers, lake = Layers(spark, sf0001), _lake(tmp_path)
    clean_gps_source(layers, lake.silver, lake.quarantine)
    silver = f"{lake.silver}/gps_onibus"
    before = _files(silver)
    dates = sorted({r.data for r in spark.read.parquet(silver).select("data").distinct().collect()})
    chosen = dates[len(dates) // 2]
    rebuilt = rebuild_gps_dates(layers, lake, [chosen])
    after = _files(silver)
    key = f"data={chosen.isoformat()}"
    assert {k: v for k, v in before.items() if key not in k} == \
        {k: v for k, v in after.items() if key not in k}
    expected = layers.gps_silver.filter(F.col("data") == F.lit(chosen))
    assert _rows(rebuilt) == _rows(expected)
    again = rebuild_gps_dates(layers, lake, [chosen])
    assert _rows(again) == _rows(expected)


def test_rebuilding_a_date_without_rows_empties_it(spark, sf0001, tmp_path):
    layers, lake = Layers(spark, sf0001), _lake(tmp_path)
    clean_gps_source(layers, lake.silver, lake.quarantine)
    silver = f"{lake.silver}/gps_onibus"
    stale = dt.date(2020, 1, 1)
    old = layers.gps_silver.limit(3).withColumn("data", F.lit(stale))
    old.write.mode("append").partitionBy("data").parquet(silver)
    others = _rows(spark.read.parquet(silver).filter(F.col("data") != F.lit(stale)))
    assert rebuild_gps_dates(layers, lake, [stale]).count() == 0
    after = spark.read.parquet(silver)
    assert after.filter(F.col("data") == F.lit(stale)).count() == 0
    assert _rows(after) == others


def test_previous_day_run_replaces_only_that_day(spark, sf0001, tmp_path):
    layers, lake = Layers(spark, sf0001), _lake(tmp_path)
    run_nightly(layers, lake)
    full = spark.read.parquet(published_location(spark, KPI_TABLE))
    days = sorted({r.data for r in full.select("data").distinct().collect()})
    day = days[-2]
    others_before = _rows(full.filter(F.col("data") != F.lit(day)))
    got = run_previous_day(layers, lake, day)
    expected = layers.kpi.filter(F.col("data") == F.lit(day))
    assert _rows(got) == _rows(expected)
    now = spark.table(KPI_TABLE)
    assert _rows(now.filter(F.col("data") != F.lit(day))) == others_before


def _without_duration(rows):
    return [tuple(v for k, v in r.asDict().items() if k != "duracao_s") for r in rows]


def test_nightly_run_is_repeatable(spark, sf0001, tmp_path):
    layers, lake = Layers(spark, sf0001), _lake(tmp_path)
    first = run_nightly(layers, lake).collect()
    kpi1, dem1 = _rows(spark.table(KPI_TABLE)), _rows(spark.table(DEMAND_TABLE))
    silver1 = _rows(spark.read.parquet(f"{lake.silver}/gps_onibus"))
    second = run_nightly(Layers(spark, sf0001), lake).collect()
    assert _rows(spark.table(KPI_TABLE)) == kpi1 and _rows(spark.table(DEMAND_TABLE)) == dem1
    assert _rows(spark.read.parquet(f"{lake.silver}/gps_onibus")) == silver1
    assert _without_duration(first) == _without_duration(second)
    m = {r.fonte: r for r in second}
    for r in m.values():
        rejects = (r.rejeitadas_nulos + r.rejeitadas_tempo + r.rejeitadas_dedup
                   + r.rejeitadas_coordenadas + r.rejeitadas_direcao + r.rejeitadas_tarifa)
        assert r.lidas == rejects + r.escritas
    assert spark.sql("SELECT count(*) AS n FROM int_passageiros_por_hora").first().n > 0
    assert spark.sql("SELECT count(*) AS n FROM stg_gps_onibus").first().n == \
        spark.read.parquet(f"{lake.silver}/gps_onibus").count()
    checks = spark.read.parquet(f"{lake.gold}/_check_results")
    assert checks.select("model", "column_name", "check_type").distinct().count() == 26


def test_failed_checks_keep_previous_version(spark, sf0001, tmp_path):
    layers = Layers(spark, sf0001)
    gold = str(tmp_path / "gold")
    old_kpi = write_version(layers.kpi.limit(5), gold, KPI_TABLE)
    old_dem = write_version(layers.demand.limit(5), gold, DEMAND_TABLE)
    publish_passing(spark, {KPI_TABLE: old_kpi, DEMAND_TABLE: old_dem},
                    spark.createDataFrame([], "model string, passed boolean"))
    new_kpi = write_version(layers.kpi, gold, KPI_TABLE)
    new_dem = write_version(layers.demand, gold, DEMAND_TABLE)
    results = spark.createDataFrame(
        [(KPI_TABLE, "otp_pct", "not_null", 3, False), (DEMAND_TABLE, "estacao", "not_null", 0, True)],
        "model string, column_name string, check_type string, failures bigint, passed boolean")
    out = {r.table_name: (r.checks_failed, r.published)
           for r in publish_passing(spark, {KPI_TABLE: new_kpi, DEMAND_TABLE: new_dem},
                                    results).collect()}
    assert out == {KPI_TABLE: (1, False), DEMAND_TABLE: (0, True)}
    assert published_location(spark, KPI_TABLE).endswith(old_kpi.rsplit("/", 1)[-1])
    assert published_location(spark, DEMAND_TABLE).endswith(new_dem.rsplit("/", 1)[-1])
    assert spark.table(KPI_TABLE).count() == 5


def test_kpi_columns_fixed(spark, sf0001):
    assert tuple(Layers(spark, sf0001).kpi.columns) == fleet.KPI_COLUMNS
    assert dt.date(2026, 3, 16) <= Layers(spark, sf0001).kpi.agg(F.min("data")).first()[0]


def test_open_gold_restores_the_published_versions(spark, sf0001, tmp_path):
    layers = Layers(spark, sf0001)
    gold = str(tmp_path / "gold")
    first = write_version(layers.kpi.limit(4), gold, KPI_TABLE)
    second = write_version(layers.kpi.limit(7), gold, KPI_TABLE)
    failed = write_version(layers.kpi.limit(2), gold, KPI_TABLE)
    none = spark.createDataFrame([], "model string, passed boolean")
    publish_passing(spark, {KPI_TABLE: first}, none, gold)
    publish_passing(spark, {KPI_TABLE: second}, none, gold)
    bad = spark.createDataFrame([(KPI_TABLE, False)], "model string, passed boolean")
    publish_passing(spark, {KPI_TABLE: failed}, bad, gold)
    spark.sql(f"DROP TABLE {KPI_TABLE}")  # a new session starts with no catalog entry
    restored = open_gold(spark, gold).collect()
    assert [r.table_name for r in restored] == [KPI_TABLE]
    assert restored[0].path == second
    assert spark.table(KPI_TABLE).count() == 7
