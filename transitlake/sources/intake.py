"""Which Bronze files a lake has taken in, so that a run reads only new ones.

The record of a source is a small table of file paths.  Files are added to it
after everything made from them is written: a run that fails midway is repeated
over the same files by the next one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.paths import landing_date


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``path`` and ``landed`` (the date its folders name) of every file in ``folder``,
    plain or gzipped.

    Only the folder is listed, no file is opened.  A missing folder has no files.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .option("pathGlobFilter", f"*.{{{suffix},{suffix}.gz}}").load(folder))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "path string, landed date")
    return files.select("path", landing_date("path").alias("landed"))


def new_files(spark: SparkSession, files: DataFrame, record: str,
              until: date | None = None) -> list[str]:
    """Paths of ``files`` not in ``record`` yet, with ``until`` only those landed before."""
    try:
        known = spark.read.schema("path string").parquet(record)
        files = files.join(known, "path", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    if until is not None:
        files = files.filter(F.col("landed") < F.lit(until))
    return sorted(r["path"] for r in files.select("path").collect())


def record_files(spark: SparkSession, paths: list[str], record: str) -> None:
    """Add files to a record, as one new file."""
    rows = spark.createDataFrame([(p,) for p in paths], "path string")
    rows.coalesce(1).write.mode("append").parquet(record)
