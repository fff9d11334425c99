"""Column helpers: time parsing, calendar, rounding, classes, hashing, paths."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from transitlake.functions import (
    day_period, day_type, landing_date, landing_hour, local_hour, otp_class, parse_instant,
    percent, round_half_up, salted_sha256, weekday_name, weekday_number)

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-23T21:20:01.132973+00:00", dt.datetime(2026, 3, 23, 21, 20, 1, 132973)),
    ("2026-03-20T10:00:00Z", dt.datetime(2026, 3, 20, 10, 0)),
    ("2026-03-20T10:00:00-03:00", dt.datetime(2026, 3, 20, 13, 0)),
    ("2026-03-20T10:00:00", dt.datetime(2026, 3, 20, 10, 0)),
    ("2026-03-20T10:00:00.5Z", dt.datetime(2026, 3, 20, 10, 0, 0, 500000)),
    ("2024-02-29T10:00:00Z", dt.datetime(2024, 2, 29, 10, 0)),
    ("2026-02-30T25:61:00Z", None),
    ("2026-02-29T10:00:00Z", None),
    (" 2026-03-20T10:00:00Z ", None),
    ("16/03/2026 08:14:30", None),
    ("N/A", None),
    ("", None),
    ("2026-03-20T10:00:00.1234567Z", None),
    ("2026-03-20 10:00:00Z", None),
    (None, None),
])
def test_parse_instant(spark, text, expected):
    got = _one(spark, parse_instant(F.col("v")), text)
    assert got == expected


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = spark.createDataFrame([("2026-03-20T10:00:00",)], "v string") \
            .select(F.unix_timestamp(parse_instant("v")).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2026, 3, 20, 10, tzinfo=UTC).timestamp())


@pytest.mark.parametrize("hour,period", [
    (0, "noturno"), (5, "noturno"), (6, "pico_manha"), (9, "pico_manha"), (10, "fora_pico"),
    (16, "fora_pico"), (17, "pico_tarde"), (20, "pico_tarde"), (21, "noturno"), (23, "noturno"),
])
def test_day_period_bounds(spark, hour, period):
    assert _one(spark, day_period(F.col("v")), hour, "v int") == period


@pytest.mark.parametrize("pct,label", [
    (100.0, "BOM"), (90.0, "BOM"), (89.99, "REGULAR"), (75.0, "REGULAR"), (74.99, "CRITICO"),
    (0.0, "CRITICO"), (None, "CRITICO"),
])
def test_otp_class_bounds(spark, pct, label):
    assert _one(spark, otp_class(F.col("v")), pct, "v double") == label


@pytest.mark.parametrize("x,places,expected", [
    (1.005, 2, 1.01), (2.675, 2, 2.68), (66.666666, 2, 66.67), (28.55, 1, 28.6),
    (28.549999999, 1, 28.5), (-2.55, 1, -2.6), (0.0, 1, 0.0), (None, 1, None),
])
def test_round_half_up(spark, x, places, expected):
    assert _one(spark, round_half_up(F.col("v"), places), x, "v double") == expected


def test_percent_of_zero_is_null(spark):
    row = spark.createDataFrame([(1, 0)], "n long, d long").select(percent("n", "d").alias("p")).first()
    assert row["p"] is None


def test_calendar_columns(spark):
    # 2026-04-26 is a Sunday, 2026-04-25 a Saturday, 2026-04-27 a Monday.
    df = spark.createDataFrame([(dt.date(2026, 4, 26),), (dt.date(2026, 4, 25),),
                                (dt.date(2026, 4, 27),)], "d date")
    rows = df.select(weekday_number("d").alias("n"), weekday_name("d").alias("w"),
                     day_type("d").alias("t")).collect()
    assert [(r.n, r.w, r.t) for r in rows] == [
        (0, "Domingo", "sunday"), (6, "Sábado", "saturday"), (1, "Segunda", "weekday")]


def test_local_hour_is_three_hours_behind(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 20, 1, 30),)], "t timestamp")
    assert df.select(local_hour("t").alias("h")).first()["h"] == 22


def test_salted_sha256_matches_hashlib(spark):
    # Card ids below are made up for the test.
    df = spark.createDataFrame([("card-1",), (None,), ("",)], "c string")
    got = [r["t"] for r in df.select(salted_sha256("c", "pepper").alias("t")).collect()]
    assert got == [hashlib.sha256(b"peppercard-1").hexdigest(), None,
                   hashlib.sha256(b"pepper").hexdigest()]


def test_landing_parts(spark):
    df = spark.createDataFrame([
        ("gps_onibus/ano=2026/mes=03/dia=23/hora=21/gps_20260323_212030_f00.json",),
        ("catracas/ano=2026/mes=04/dia=01/catracas_20260401_1743_f00.json",),
        ("elsewhere/file.json",)], "f string")
    rows = df.select(landing_date("f").alias("d"), landing_hour("f").alias("h")).collect()
    assert rows[0].d == dt.date(2026, 3, 23) and rows[0].h == dt.datetime(2026, 3, 23, 21)
    assert rows[1].d == dt.date(2026, 4, 1) and rows[1].h is None
    assert rows[2].d is None and rows[2].h is None
