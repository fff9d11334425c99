"""Strict ISO-8601 instants from raw event text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date 'T' time, an optional 1-6 digit fraction and
# an optional 'Z' or +-HH:MM offset; nothing before or after, not even a
# final line break.
ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_instant(text: Column | str) -> Column:
    """Parse event text to a UTC instant, or null when it is not one.

    The text must match :data:`ISO_INSTANT` and name a real calendar instant
    (no 30 February, no hour 25).  Text without an offset is read as UTC
    whatever the session zone, by appending ``Z`` before the cast.  Once the
    pattern matched, an offset is present exactly when the text ends in
    ``Z`` or has a sign six characters from the end, so one regular
    expression per value suffices.
    """
    s = F.col(text) if isinstance(text, str) else text
    has_offset = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))
