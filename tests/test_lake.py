"""The lake built from Bronze files: equal to the jobs, incremental, all or nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from transitlake.plans import bikes, cleaning, lake, marts, statements, trips, weather
from transitlake.plans.lake import LakeFolders, MissingSources, SilverLayers
from transitlake.plans.layers import Layers
from transitlake.sources.gold import open_gold
from transitlake.sources.trips_csv import land_trips_csv

CLOCKS = ("_processed_at", "_dbt_updated_at")
JOBS = {
    "gps_onibus_clean": cleaning.gps_silver, "catracas_clean": cleaning.taps_silver,
    "bikes_status_clean": cleaning.bikes_silver, "viagens_clean": trips.trips_upsert_silver,
    "stg_clima": weather.weather_hourly, "fct_viagens_diarias": trips.daily_trip_counts,
    "fct_receita_diaria": trips.daily_revenue, "fct_trips_bikes": bikes.bike_trips,
    "dim_veiculos": trips.fleet_status_dimension, "dim_paradas": trips.stop_dimension,
    "dim_calendario": trips.calendar_dimension, "agg_demanda_por_hora": marts.hourly_station_demand,
    "kpi_operacional_diario": marts.daily_line_kpi,
    "rpt_regulatorio_mensal": trips.monthly_regulatory_report,
}


def rows(df, columns=None) -> list[str]:
    columns = [c for c in columns or df.columns if c not in CLOCKS]
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r])
                  for r in df.select(*columns).collect())


def table(spark, folders, name):
    if name in lake.SILVER_TABLES.values():
        return spark.read.parquet(folders.table(name))
    return spark.table(name)


def assert_equals_jobs(spark, folders, tables_dir):
    for name, job in JOBS.items():
        expected = job(spark, tables_dir)
        assert rows(table(spark, folders, name), expected.columns) == rows(expected), name


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """A Bronze folder with all rows of the raw tables."""
    folder = str(tmp_path_factory.mktemp("bronze"))
    lake.land_tables(Layers(spark, sf0001), folder)
    return folder


def test_landed_files_are_compressed(landed):
    from pathlib import Path
    files = {source: [p.name for p in Path(landed, source).rglob("part-*")]
             for source in lake.SILVER_TABLES}
    for source, names in files.items():
        ending = ".csv.gz" if source == "viagens" else ".json.gz"
        assert names and all(n.endswith(ending) for n in names), source


def test_night_by_night_equals_every_job(spark, sf0001, landed, tmp_path):
    folders = LakeFolders(landed, str(tmp_path / "silver"), str(tmp_path / "gold"))
    night = dt.date(2026, 4, 12)
    first = lake.update_lake(spark, sf0001, folders, until=night)
    assert all(first.values())
    old = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "silver/gps_onibus_clean").glob("data=*")}
    assert all(lake.update_lake(spark, sf0001, folders, night=night).values())
    assert_equals_jobs(spark, folders, sf0001)
    # Dates without new rows are not written again.
    new = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "silver/gps_onibus_clean").glob("data=*")}
    assert new["data=2026-03-20"] == old["data=2026-03-20"] and new != old
    again = lake.update_lake(spark, sf0001, folders, night=night)
    assert set(again.values()) == {0}
    assert open_gold(spark, folders.gold).count() == 9


def test_a_missing_source_stops_the_run_before_it_writes(spark, sf0001, landed, tmp_path):
    folders = LakeFolders(landed, str(tmp_path / "silver"), str(tmp_path / "gold"))
    with pytest.raises(MissingSources) as stopped:
        lake.update_lake(spark, sf0001, folders, night=dt.date(2026, 4, 16))
    assert "bikes_iot" in stopped.value.sources and not (tmp_path / "silver").exists()


def test_feed_files_with_one_array_are_taken_in(spark, sf0001, tmp_path):
    # Made-up readings: a first file, then a late one with an earlier name and a repeat.
    def reading(second: int, speed: float) -> dict:
        return {"vehicle_id": "BUS-000001", "line_id": "L001", "lat": -22.8, "lon": -47.0,
                "speed_kmh": speed, "timestamp": f"2026-03-20T10:00:{second:02d}Z"}

    folders = LakeFolders(str(tmp_path / "b"), str(tmp_path / "s"), str(tmp_path / "g"))
    layers = SilverLayers(spark, sf0001, folders)
    for name, events in (("b.json", [reading(1, 10.0), reading(2, 20.0)]),
                         ("a.json", [reading(2, 30.0), reading(3, 130.0)])):
        folder = tmp_path / "b/gps_onibus/ano=2026/mes=03/dia=20/hora=10"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(json.dumps(events, indent=1))
        assert lake.take_in(layers, folders)["gps_onibus"] == 1
    got = spark.read.parquet(folders.table("gps_onibus_clean"))
    assert sorted((r.timestamp.second, r.speed_kmh, r.is_outlier) for r in got.collect()) == [
        (1, 10.0, False), (2, 30.0, False), (3, 130.0, True)]


def test_daily_trip_loads(spark, sf0001, tmp_path):
    import duckdb
    early = F.col("_file") < "viagens/ano=2026/mes=03/dia=24"
    land_trips_csv(Layers(spark, sf0001).raw("trips").filter(early), str(tmp_path / "b"))
    places = str(tmp_path / "b"), str(tmp_path / "s"), str(tmp_path / "v")
    now = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
    loads = list(map(tuple, trips.load_daily_extracts(spark, *places, now).collect()))
    database = duckdb.connect()
    database.sql(f"CREATE VIEW trips AS SELECT * FROM '{sf0001}/trips.parquet' "
                 "WHERE _file < 'viagens/ano=2026/mes=03/dia=24'")
    assert loads == sorted(database.sql(statements.statement("trips_daily_load")).fetchall())
    # Loading old extracts again, after later ones, changes nothing.
    before = rows(trips.read_trips_silver(spark, places[1]))
    again = trips.load_daily_extracts(spark, *places, now).collect()
    assert {tuple(r)[2:] for r in again} == {(0, 0, 0, loads[-1][-1])}
    assert rows(trips.read_trips_silver(spark, places[1])) == before
