"""Streams: equal to batch on on-time data, bounded dedup, restart safety."""

from __future__ import annotations

import datetime as dt
import time
from transitlake.operators import gps, taps

NOW = dt.datetime(2026, 4, 28, tzinfo=dt.timezone.utc)


def _gps_rows(minutes, vehicle="BUS-1", occ=50, pos0=0):
    return [{"vehicle_id": vehicle, "line_id": "L001", "speed_kmh": 30.0, "occupancy_pct": occ,
             "timestamp": (dt.datetime(2026, 4, 27, 10) + dt.timedelta(minutes=m)).isoformat() + "Z",
             "_pos": pos0 + i} for i, m in enumerate(minutes)]


def _land(spark, folder, rows, builder):
    """Add one Parquet file of raw rows to a table folder (one micro-batch)."""
    builder(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
    time.sleep(1.1)  # distinct modification times keep the files in landing order


def test_array_bronze_files_stream_with_positions(spark, tmp_path):
    import json
    from transitlake.contracts import GPS_EVENT
    from transitlake.sources.bronze import read_bronze_stream
    folder = tmp_path / "gps_onibus" / "ano=2026" / "mes=04" / "dia=27" / "hora=10"
    folder.mkdir(parents=True)
    events = [{"vehicle_id": f"BUS-{i}", "line_id": "L001", "lat": -22.8, "lon": -47.0,
               "speed_kmh": 20.0, "timestamp": "2026-04-27T10:00:00Z"} for i in range(3)]
    (folder / "a.json").write_text(json.dumps(events))
    (folder / "b.json").write_text(json.dumps(events[0]))
    stream = read_bronze_stream(spark, str(tmp_path / "gps_onibus"), GPS_EVENT)
    (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
     .trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination())
    got = sorted((r._file.rsplit("/", 1)[-1], r._pos, r.vehicle_id)
                 for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("a.json", 0, "BUS-0"), ("a.json", 1, "BUS-1"), ("a.json", 2, "BUS-2"),
                   ("b.json", 0, "BUS-0")]
