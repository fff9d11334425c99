"""Silver tables: Snappy Parquet partitioned by date, replaced per date.

Writes use dynamic partition overwrite, so a run replaces exactly the dates
it produces and leaves every other date as it was.  Rows are rebalanced on
the partition column before writing: each task writes few dates, and
adaptive execution splits a heavy date over several tasks instead of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(df: DataFrame, path: str, by: str = "data",
                      sort_within: Sequence[str] = (), replace: str = "dynamic",
                      spread: bool = True, compression: str = "snappy") -> None:
    """Write ``df`` under ``path`` partitioned by ``by``.

    ``replace='dynamic'`` replaces only the partitions present in ``df``
    (an empty ``df`` changes nothing); ``replace='all'`` rebuilds the table.
    ``spread=False`` leaves out the shuffle, for rows read from files that
    already hold few dates each; a task then keeps a file open per date instead
    of sorting its rows, which could spill.
    """
    conf = df.sparkSession.conf
    open_files = conf.get(OPEN_FILES)
    out = df.hint("rebalance", by) if spread else df
    if sort_within:
        out = out.sortWithinPartitions(by, *sort_within)
    mode = "dynamic" if replace == "dynamic" else "static"
    try:
        if not spread:
            conf.set(OPEN_FILES, "40")
        (out.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .option("compression", compression).partitionBy(by).parquet(path))
    finally:
        conf.set(OPEN_FILES, open_files)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: Sequence[str]) -> DataFrame:
    """Read a partitioned table back with its declared schema and column order.

    A table that was never written reads as empty.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns)


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     values: Sequence, by: str = "data") -> None:
    """Replace the given partitions of a table with nothing.

    Uses SQL ``INSERT OVERWRITE ... PARTITION`` with no rows through a
    transient external catalog table over ``path`` (dropping it keeps the
    data), so only those partitions change.  A rebuild calls this for the
    dates it was asked to rebuild that produced no rows.
    """
    if not values:
        return
    name = f"transitlake_rewrite_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    others = [f for f in schema.fields if f.name != by]
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{by}`) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.createDataFrame([], T.StructType(others)).createOrReplaceTempView(f"{name}_empty")
        select = ", ".join(f"`{f.name}`" for f in others)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{by}` = '{v}') "
                      f"SELECT {select} FROM {name}_empty")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_empty")
