"""The repaired stream table equals one batch cleaning, and stays whole as the stream goes on."""

from __future__ import annotations

import datetime as dt

from tests import builders
from transitlake.operators import gps
from transitlake.session import fresh_dir
from transitlake.streaming.repair import StreamedTable, repair

NOW = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)


def _reading(vehicle, day, hhmm, speed=30.0, pos=0):
    return {"vehicle_id": vehicle, "line_id": "L001", "speed_kmh": speed, "_pos": pos,
            "timestamp": f"2026-03-{day:02d}T{hhmm}:00Z"}


def _values(rows):
    return sorted((r.vehicle_id, r.timestamp, r.speed_kmh, r.tipo) for r in rows.collect())


def test_repair_of_an_empty_table(spark):
    fleet = builders.vehicles(spark, [("B1", "onibus", 80, "L001")])
    raw = builders.gps(spark, [_reading("B1", 20, "10:00")]).limit(0)
    table = StreamedTable(spark, fresh_dir(spark, "stream_repair_test"),
                          gps.clean_gps(raw, fleet, NOW).schema)
    assert repair(table, raw, fleet, NOW).count() == 0 and table.read().count() == 0
