"""Partition values carried in Bronze object paths.

Bronze objects land under ``<source>/ano=YYYY/mes=MM/dia=DD[/hora=HH]/...``,
named for their landing time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_part(path: Column | str, key: str) -> Column:
    """The value of one ``key=value`` folder of a path, or null."""
    return F.nullif(F.regexp_extract(_c(path), rf"(?:^|/){key}=([^/]+)/", 1), F.lit(""))


def landing_date(path: Column | str) -> Column:
    """The landing date named by the ano/mes/dia folders of a path."""
    p = _c(path)
    return F.try_make_timestamp(
        landing_part(p, "ano").try_cast("int"), landing_part(p, "mes").try_cast("int"),
        landing_part(p, "dia").try_cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def landing_hour(path: Column | str) -> Column:
    """The landing hour (UTC instant) named by the ano/mes/dia/hora folders."""
    p = _c(path)
    return F.try_make_timestamp(
        landing_part(p, "ano").try_cast("int"), landing_part(p, "mes").try_cast("int"),
        landing_part(p, "dia").try_cast("int"), landing_part(p, "hora").try_cast("int"),
        F.lit(0), F.lit(0))
