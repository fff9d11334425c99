"""Small raw tables built row by row for hand-checked cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.contracts import RAW_SCHEMAS

GPS_KEYS = ("vehicle_id", "line_id", "direction", "lat", "lon", "speed_kmh", "occupancy_pct",
            "engine_on", "door_open", "status", "timestamp", "schema_version", "_file", "_pos")
TAP_KEYS = ("event_id", "gate_id", "station_id", "direction", "card_type", "card_hash", "fare_paid",
            "timestamp", "schema_version", "_file", "_pos")
BIKE_KEYS = ("bike_id", "station_id", "status", "lat", "lon", "battery_pct", "lock_status",
             "timestamp", "_file", "_pos")


def gps(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"direction": "IDA", "lat": -22.8, "lon": -47.0, "occupancy_pct": 50,
            "engine_on": True, "door_open": False, "status": "on_route", "schema_version": "1.0",
            "_file": "gps_onibus/ano=2026/mes=04/dia=27/hora=10/gps_20260427_100030_f00.json"}
    data = []
    for i, r in enumerate(rows):
        full = {**base, "_pos": i, **r}
        data.append(tuple(full.get(k) for k in GPS_KEYS))
    return spark.createDataFrame(data, RAW_SCHEMAS["bus_positions"])


def taps(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"gate_id": "GATE-EST-01-01", "station_id": "EST-01", "schema_version": "1.0",
            "_file": "catracas/ano=2026/mes=04/dia=26/catracas_20260426_1000_f00.json"}
    data = []
    for i, r in enumerate(rows):
        full = {**base, "_pos": i, **r}
        data.append(tuple(full.get(k) for k in TAP_KEYS))
    return spark.createDataFrame(data, RAW_SCHEMAS["turnstile_taps"])


def bikes(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"lat": -22.8, "lon": -47.0, "battery_pct": 80, "lock_status": "locked",
            "_file": "bikes_iot/ano=2026/mes=03/dia=20/bikes_20260320_1000_f00.json"}
    data = []
    for i, r in enumerate(rows):
        full = {**base, "_pos": i, **r}
        data.append(tuple(full.get(k) for k in BIKE_KEYS))
    return spark.createDataFrame(data, RAW_SCHEMAS["bike_telemetry"])


def vehicles(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMAS["vehicles"])
