"""Bronze JSON reading and landing, Silver partition writes, trip CSV extracts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from transitlake.contracts import GPS_EVENT, RAW_SCHEMAS, TRIP_RECORD
from transitlake.sources.bronze import (
    land_bronze_json, landing_columns, read_bronze_json, read_landed_json)
from transitlake.sources.silver import read_partitioned, write_partitioned
from transitlake.sources.trips_csv import (
    RECORD_COLUMNS, land_trips_csv, read_trips_csv, select_range, stamp_extract)


def _event(i, **kw):
    base = {"vehicle_id": f"BUS-{i:04d}", "line_id": "L001", "lat": -22.8, "lon": -47.0,
            "speed_kmh": 30.5, "occupancy_pct": 40, "engine_on": True, "door_open": False,
            "status": "on_route", "timestamp": "2026-04-27T10:00:00Z", "schema_version": "1.0"}
    base.update(kw)
    return base


def test_read_bronze_array_layout(spark, tmp_path):
    deep = tmp_path / "gps_onibus" / "ano=2026" / "mes=04" / "dia=27" / "hora=10"
    deep.mkdir(parents=True)
    (deep / "a.json").write_text(json.dumps([_event(1), _event(2, occupancy_pct=77.0)], indent=2))
    (deep / "b.json").write_text(json.dumps(_event(3)))
    (deep / "c.json").write_text("[]")
    (deep / "d.json").write_text('[{"vehicle_id": "BUS-0004", "lat": ')  # truncated on purpose
    (deep / "e.json").write_text(json.dumps([_event(5, speed_kmh="fast")]))
    df = read_bronze_json(spark, str(tmp_path / "gps_onibus"), GPS_EVENT)
    rows = {(r._file.rsplit("/", 1)[-1], r._pos): r for r in df.collect()}
    assert sorted(rows) == [("a.json", 0), ("a.json", 1), ("b.json", 0), ("d.json", 0),
                            ("e.json", 0)]
    assert rows[("a.json", 1)].occupancy_pct == 77
    assert rows[("b.json", 0)].vehicle_id == "BUS-0003"
    assert rows[("d.json", 0)].vehicle_id is None
    bad_field = rows[("e.json", 0)]
    assert bad_field.speed_kmh is None and bad_field.vehicle_id == "BUS-0005"


def test_read_bronze_lines_layout(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "x.json").write_text("\n".join(json.dumps(_event(i)) for i in range(3)))
    df = read_bronze_json(spark, str(folder), GPS_EVENT, layout="lines")
    assert sorted((r.vehicle_id, r._pos) for r in df.collect()) == [
        ("BUS-0000", 0), ("BUS-0001", 1), ("BUS-0002", 2)]


def test_missing_bronze_folder_is_empty(spark, tmp_path):
    df = read_bronze_json(spark, str(tmp_path / "nothing_here"), GPS_EVENT)
    assert df.count() == 0 and "_pos" in df.columns


def test_landing_appends_and_keeps_raw_text(spark, tmp_path, sf0001):
    raw = spark.read.schema(RAW_SCHEMAS["bus_positions"]).parquet(f"{sf0001}/bus_positions.parquet")
    payload = [f.name for f in GPS_EVENT.fields]
    events = raw.select(*payload, *landing_columns("_file"))
    root = str(tmp_path / "bronze")
    land_bronze_json(events, root, "gps_onibus", payload)
    once = read_landed_json(spark, root, "gps_onibus", GPS_EVENT)
    assert once.count() == raw.count()
    assert once.filter(F.length("mes") != 2).count() == 0
    assert once.select("timestamp").subtract(raw.select("timestamp")).count() == 0
    land_bronze_json(events, root, "gps_onibus", payload)
    assert read_landed_json(spark, root, "gps_onibus", GPS_EVENT).count() == 2 * raw.count()


def test_partition_overwrite_replaces_only_present_dates(spark, tmp_path):
    path = str(tmp_path / "silver")
    first = spark.createDataFrame([(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 2))],
                                  "v int, data date")
    write_partitioned(first, path)
    write_partitioned(spark.createDataFrame([(3, dt.date(2026, 3, 2))], "v int, data date"), path)
    write_partitioned(spark.createDataFrame([], "v int, data date"), path)
    got = read_partitioned(spark, path, first.schema, ["v", "data"])
    assert sorted((r.v, r.data.day) for r in got.collect()) == [(1, 1), (3, 2)]


def test_trip_csv_round_trip(spark, tmp_path):
    # Trip rows below are made up for the test, with awkward values on purpose.
    rows = [
        ("t1", " metro", "MET-1", "EST-01", "EST-02", "abc", Decimal("4.90"), dt.date(2026, 3, 20),
         dt.datetime(2026, 3, 20, 8, 0, 0, 123456), None, 15, "TRN-001",
         dt.datetime(2026, 3, 20, 9, 0)),
        ("t2", "Bicicleta ", None, None, "ST-001", None, Decimal("-4.90"), dt.date(2026, 3, 21),
         dt.datetime(2026, 3, 21, 23, 59, 59), dt.datetime(2026, 3, 21, 23, 0), None, None,
         dt.datetime(2026, 3, 25, 0, 0, 0, 1)),
        ("t3", "onibus", "L001", "STOP-0001", "", 'x,"y"\\ ', Decimal("0.00"), dt.date(2026, 3, 22),
         None, None, None, "BUS-000001", None),
        ("t4", "onibus", "L001", "STOP-0001", "STOP-0002", "z", Decimal("1.00"),
         dt.date(2026, 3, 23), None, None, None, None, None),
    ]
    trips = select_range(spark.createDataFrame(rows, TRIP_RECORD), dt.date(2026, 3, 20),
                         dt.date(2026, 3, 23))
    extract = stamp_extract(trips, dt.date(2026, 3, 24))
    landed = land_trips_csv(extract, str(tmp_path / "bronze"))
    back = read_trips_csv(spark, landed)
    assert sorted(map(tuple, back.select(*RECORD_COLUMNS).collect())) == sorted(rows[:3])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, extract.collect()))
    assert [f.name for f in (tmp_path / "bronze/viagens/ano=2026/mes=03").glob("dia=*")] == ["dia=24"]
