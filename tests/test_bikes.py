"""Bike rides from in-use runs, and station availability against brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import builders
from transitlake.operators import bikes
from transitlake.plans.bike_days import BikeHistory
from transitlake.session import fresh_dir

NOW = dt.datetime(2026, 3, 21, tzinfo=dt.timezone.utc)


def _silver(spark, rows):
    return bikes.clean_bikes(builders.bikes(spark, rows), NOW)


def _r(bike, hhmm, status, station=None, day=20):
    return {"bike_id": bike, "timestamp": f"2026-03-{day:02d}T{hhmm}:00Z", "status": status,
            "station_id": station}


def test_runs_become_trips(spark):
    rows = [_r("B1", "08:00", "available", "ST-001"), _r("B1", "08:10", "in_use"),
            _r("B1", "08:40", "IN_USE"), _r("B1", "09:00", "available", "ST-002"),
            _r("B1", "10:00", "in_use"), _r("B1", "10:30", "maintenance", "ST-003"),
            _r("B1", "11:00", "in_use"),
            _r("B2", "07:00", "in_use"), _r("B2", "07:30", "available", "ST-009")]
    got = sorted((r.bike_id, r.inicio_ts.strftime("%H:%M"), r.fim_ts and r.fim_ts.strftime("%H:%M"),
                  r.estacao_origem, r.estacao_destino, r.duracao_min, r.leituras)
                 for r in bikes.bike_trips(_silver(spark, rows)).collect())
    assert got == [("B1", "08:10", "09:00", "ST-001", "ST-002", 50.0, 2),
                   ("B1", "10:00", "10:30", "ST-002", "ST-003", 30.0, 1),
                   ("B1", "11:00", None, "ST-003", None, None, 1),
                   ("B2", "07:00", "07:30", None, "ST-009", 30.0, 1)]


def _availability_brute_force(readings):
    out = {}
    lo = min(ts for _, ts, _, _ in readings).replace(minute=0, second=0, microsecond=0)
    hi = max(ts for _, ts, _, _ in readings).replace(minute=0, second=0, microsecond=0)
    h = lo
    while h <= hi:
        end = h + dt.timedelta(hours=1)
        for bike in {b for b, *_ in readings}:
            before = [r for r in readings if r[0] == bike and r[1] < end]
            if not before:
                continue
            _, ts, status, station = max(before, key=lambda r: r[1])
            if status.lower() == "available" and station and end - ts <= dt.timedelta(hours=2):
                out[(station, h)] = out.get((station, h), 0) + 1
        h = end
    return out


def test_availability_matches_brute_force(spark):
    rows = [_r("B1", "08:00", "available", "ST-001"), _r("B1", "10:00", "available", "ST-001"),
            _r("B1", "13:30", "in_use"), _r("B1", "14:00", "AVAILABLE", "ST-002"),
            _r("B2", "08:59", "available", "ST-001"), _r("B2", "09:00", "in_use"),
            _r("B2", "09:30", "available", "ST-003"), _r("B3", "07:00", "maintenance", "ST-001"),
            _r("B3", "12:00", "available", None), _r("B4", "06:15", "available", "ST-004")]
    silver = _silver(spark, rows)
    readings = [(r.bike_id, r.timestamp, r.status, r.station_id) for r in silver.collect()]
    got = {(r.station_id, r.hour_ts): r.bicicletas_disponiveis
           for r in bikes.station_availability(silver).collect()}
    assert got == _availability_brute_force(readings)


def test_low_battery_is_that_of_the_reading_that_places_the_bike(spark):
    rows = [{**_r("B1", "08:00", "available", "ST-001"), "battery_pct": 5},
            {**_r("B1", "08:30", "available", "ST-001"), "battery_pct": 20},
            {**_r("B2", "08:10", "available", "ST-001"), "battery_pct": 19},
            {**_r("B3", "08:20", "available", "ST-001"), "battery_pct": None},
            {**_r("B4", "08:20", "in_use", "ST-001"), "battery_pct": 3},
            _r("B5", "09:10", "available", "ST-002")]
    got = sorted((r.station_id, r.hour_ts.hour, r.bicicletas_bateria_baixa, r.bateria_minima)
                 for r in bikes.low_battery_stations(_silver(spark, rows)).collect())
    assert got == [("ST-001", 8, 1, 19), ("ST-001", 9, 1, 19)]


def test_rebalancing_score(spark):
    rows = [_r("B1", "08:00", "available", "ST-001"), _r("B1", "08:10", "in_use"),
            _r("B1", "09:00", "available", "ST-002"), _r("B2", "08:00", "available", "ST-001"),
            _r("B2", "08:10", "in_use"), _r("B2", "09:00", "available", "ST-001")]
    got = {r.station_id: (r.partidas, r.chegadas, r.score)
           for r in bikes.rebalancing_score(bikes.bike_trips(_silver(spark, rows))).collect()}
    assert got == {"ST-001": (2, 1, 1 / 3), "ST-002": (0, 1, -1.0)}


def test_runs_across_midnight_and_idle_days(spark):
    rows = [_r("B1", "23:00", "available", "ST-001", day=20), _r("B1", "23:30", "in_use", day=20),
            _r("B1", "00:00", "in_use", day=21), _r("B1", "00:30", "in_use", day=21),
            _r("B1", "01:00", "available", "ST-002", day=21),
            _r("B1", "10:00", "in_use", day=24), _r("B1", "10:30", "available", "ST-003", day=24)]
    got = sorted((r.inicio_ts.isoformat(), r.fim_ts.isoformat(), r.estacao_origem,
                  r.estacao_destino, r.leituras)
                 for r in bikes.bike_trips(_silver(spark, rows)).collect())
    assert got == [("2026-03-20T23:30:00", "2026-03-21T01:00:00", "ST-001", "ST-002", 3),
                   ("2026-03-24T10:00:00", "2026-03-24T10:30:00", "ST-002", "ST-003", 1)]
    silver = _silver(spark, rows)
    readings = [(r.bike_id, r.timestamp, r.status, r.station_id) for r in silver.collect()]
    avail = {(r.station_id, r.hour_ts): r.bicicletas_disponiveis
             for r in bikes.station_availability(silver).collect()}
    assert avail == _availability_brute_force(readings)


def test_stock_plan_follows_the_balance_of_the_local_day(spark):
    # Made-up rides: two leave ST-001 and return, one more leaves as the last arrives.
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    rides = [("ST-001", at(20, 10), "ST-002", at(20, 11)), ("ST-001", at(20, 10), "ST-002", at(20, 12)),
             ("ST-002", at(20, 13), "ST-001", at(20, 14)), ("ST-001", at(20, 14), None, None),
             ("ST-001", at(21, 2), "ST-003", at(21, 4))]  # 23:00 and 01:00 on the city clock
    trips = spark.createDataFrame(rides, "estacao_origem string, inicio_ts timestamp, "
                                         "estacao_destino string, fim_ts timestamp")
    stops = spark.createDataFrame([("ST-001", 3), ("ST-002", 1)], "stop_id string, docks long")
    got = {(r.station_id, r.data.day): tuple(r)[2:] for r in bikes.stock_plan(trips, stops).collect()}
    assert got == {("ST-001", 20): (3, 0, 3, False), ("ST-002", 20): (0, 2, 1, True),
                   ("ST-003", 21): (0, 1, None, None)}


def test_days_loaded_in_turn_equal_the_whole_history(spark):
    rows = [_r("B1", "22:00", "available", "ST-001"), _r("B1", "23:30", "in_use"),
            _r("B1", "00:10", "in_use", day=21), _r("B1", "00:40", "available", "ST-002", day=21),
            _r("B2", "23:45", "available", "ST-001"), _r("B2", "03:00", "in_use", day=22),
            _r("B3", "12:00", "in_use"), _r("B3", "12:30", "in_use", day=22),
            _r("B3", "13:00", "available", "ST-003", day=22), _r("B2", "03:30", "in_use", day=22)]
    silver = _silver(spark, rows)
    history = BikeHistory(spark, fresh_dir(spark, "bike_days_test"))

    def same(a, b):
        assert sorted(map(str, a.select(*b.columns).collect())) == sorted(map(str, b.collect()))

    for day in (20, 21, 22, 22):
        history.load(silver, dt.date(2026, 3, day))
        known = silver.filter(silver.data <= dt.date(2026, 3, day))
        same(history.rides(), bikes.bike_trips(known))
        same(history.availability(), bikes.station_availability(known))
    with pytest.raises(ValueError):
        history.load(silver, dt.date(2026, 3, 21))
    assert [tuple(r)[1:] for r in history.report(silver).orderBy("data").collect()] == [
        (4, 2, 0, 2, 2), (2, 0, 1, 1, 3), (4, 1, 1, 1, 1)]
