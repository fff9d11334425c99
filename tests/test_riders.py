"""Distinct riders of longer periods, taken from stored station-hours."""

from __future__ import annotations

import datetime as dt

from tests import builders
from transitlake.operators import demand, taps
from transitlake.plans.marts import add_card_hours

NOW = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)


def staged(spark, rides: list[tuple]):
    # Made-up entry taps: (event id, card, station, time).
    rows = [{"event_id": e, "card_hash": c, "station_id": s, "timestamp": t, "direction": "ENTRY",
             "card_type": "SINGLE", "fare_paid": 4.9} for e, c, s, t in rides]
    return taps.stage_taps(taps.clean_taps(builders.taps(spark, rows), NOW))


def test_batches_count_each_card_once(spark, tmp_path):
    # 29 March 2026 is a Sunday; 30 March begins the next week, 1 April the next month.
    first = [("1", "a", "EST-01", "2026-03-29T10:00:00Z"), ("2", "a", "EST-01", "2026-03-29T18:00:00Z"),
             ("3", "b", "EST-02", "2026-03-30T10:00:00Z")]
    second = [("4", "a", "EST-02", "2026-03-30T10:30:00Z"), ("5", "b", "EST-02", "2026-04-01T09:00:00Z")]
    path = str(tmp_path / "hours")
    for batch in (first, second, first):
        stored = add_card_hours(staged(spark, batch), path)
    got = {(r.periodo, r.inicio.isoformat(), r.estacao): r.cartoes
           for r in demand.riders_by_period(stored).collect()}
    assert got == {
        ("dia", "2026-03-29", "EST-01"): 1, ("dia", "2026-03-29", None): 1,
        ("dia", "2026-03-30", "EST-02"): 2, ("dia", "2026-03-30", None): 2,
        ("dia", "2026-04-01", "EST-02"): 1, ("dia", "2026-04-01", None): 1,
        ("semana", "2026-03-23", "EST-01"): 1, ("semana", "2026-03-23", None): 1,
        ("semana", "2026-03-30", "EST-02"): 2, ("semana", "2026-03-30", None): 2,
        ("mes", "2026-03-01", "EST-01"): 1, ("mes", "2026-03-01", "EST-02"): 2,
        ("mes", "2026-03-01", None): 2, ("mes", "2026-04-01", "EST-02"): 1,
        ("mes", "2026-04-01", None): 1}
