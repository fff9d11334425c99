"""Pseudonymous tokens for card identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_sha256(value: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` then ``value``.

    Null stays null, so a missing card never turns into a shared token.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.sha2(F.concat(F.lit(salt), v), 256))
