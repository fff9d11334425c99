"""Calendar columns: weekday, day type, day period and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names used in the demand mart and calendar, Sunday first.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

# Hour-of-day periods, inclusive bounds; any other hour is 'noturno'.
DAY_PERIODS = (("pico_manha", 6, 9), ("fora_pico", 10, 16), ("pico_tarde", 17, 20))
NIGHT_PERIOD = "noturno"

# Offset of the city clock from UTC, in hours.
CITY_UTC_OFFSET_HOURS = -3


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(d: Column | str) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_c(d)) - 1).cast("int")


def weekday_name(d: Column | str) -> Column:
    """Portuguese weekday name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_c(d)))


def day_type(d: Column | str) -> Column:
    """Timetable day type of a date: 'weekday', 'saturday' or 'sunday'."""
    dow = F.dayofweek(_c(d))
    return F.when(dow == 1, "sunday").when(dow == 7, "saturday").otherwise("weekday")


def day_period(hour: Column | str) -> Column:
    """Demand period of an hour of day (6-9, 10-16, 17-20, otherwise night)."""
    h = _c(hour)
    expr = None
    for name, lo, hi in DAY_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(NIGHT_PERIOD)


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0-23 of an instant (the session runs in UTC)."""
    return F.hour(_c(ts)).cast("int")


def local_hour(ts: Column | str, offset_hours: int = CITY_UTC_OFFSET_HOURS) -> Column:
    """Hour 0-23 of an instant on the city clock."""
    return F.hour(_c(ts) + F.make_dt_interval(hours=F.lit(offset_hours))).cast("int")
