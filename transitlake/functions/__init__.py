"""Column expressions shared by the jobs; all run inside the JVM."""

from transitlake.functions.calendar import (
    day_period, day_type, hour_of_day, local_hour, weekday_name, weekday_number)
from transitlake.functions.hashing import salted_sha256
from transitlake.functions.metrics import otp_class, percent, round_half_up
from transitlake.functions.paths import landing_date, landing_hour, landing_part
from transitlake.functions.timeparse import ISO_INSTANT, parse_instant

__all__ = [
    "ISO_INSTANT", "day_period", "day_type", "hour_of_day", "landing_date", "landing_hour",
    "landing_part", "local_hour", "otp_class", "parse_instant", "percent", "round_half_up",
    "salted_sha256", "weekday_name", "weekday_number",
]
