"""Gold marts: versioned Parquet folders behind catalog tables.

Every build writes a new version folder, sorted for readers (newest day
first).  A version becomes visible by pointing the catalog table of the
mart at it, a single metadata change, so readers see either the old or the
new version and never a half-written one.  A version whose checks fail is
simply never pointed at, and the previous one stays published.

Each publication is also recorded as one small JSON file under
``<gold_root>/_published`` before the catalog changes, so a new session
(or a cluster without a shared metastore) finds the current versions with
:func:`open_gold`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


def write_version(df: DataFrame, gold_root: str, table: str,
                  order: Sequence[Column | str] = ()) -> str:
    """Write a complete new version of a mart and return its folder."""
    path = f"{gold_root.rstrip('/')}/{_checked(table)}/version={uuid.uuid4().hex}"
    out = df.orderBy(*order) if order else df
    out.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path


def rebuild(df: DataFrame, gold_root: str, table: str, order: Sequence[Column | str] = ()
            ) -> DataFrame:
    """Write ``df`` as a new version of a mart, in order, and return the rows read back."""
    path = write_version(df, gold_root, table, order)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published_location(spark: SparkSession, table: str) -> str | None:
    """Folder the catalog table of a mart points at, or None if unpublished."""
    if not spark.catalog.tableExists(_checked(table)):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def publish(spark: SparkSession, table: str, path: str, gold_root: str | None = None) -> None:
    """Make ``path`` the published version of ``table`` for SQL readers.

    With ``gold_root`` the publication is first recorded there, appended as a
    new file, so the record of earlier publications is never rewritten.
    """
    name = _checked(table)
    if gold_root is not None:
        record = spark.range(1).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"),
            F.current_timestamp().alias("published_at"))
        record.coalesce(1).write.mode("append").json(f"{gold_root.rstrip('/')}/_published")
    quoted = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)


def open_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """Register the latest published version of every mart under ``gold_root``
    as a catalog table, and return (table_name, path, published_at) rows."""
    records = spark.read.schema("table_name string, path string, published_at timestamp") \
        .json(f"{gold_root.rstrip('/')}/_published")
    latest = (records.groupBy("table_name")
              .agg(F.max_by("path", "published_at").alias("path"),
                   F.max("published_at").alias("published_at")))
    rows = latest.collect()
    for r in rows:
        publish(spark, r["table_name"], r["path"])
    return spark.createDataFrame(rows, latest.schema)


def gold_catalog(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Published marts with their row counts, as one small DataFrame."""
    parts = [spark.table(_checked(t)).groupBy().count()
             .selectExpr(f"'{t}' AS table_name", "count AS rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
