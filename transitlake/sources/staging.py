"""Intermediate tables in the shared checkpoint folder.

A job that reuses one expensive result several times writes it once as
Snappy Parquet under ``spark.checkpoint.dir`` and reads it back: the lineage
is cut (a lost executor recomputes from the files, not from Bronze),
re-reads prune columns, and the data stays compressed, unlike a serialized
RDD checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from transitlake.session import fresh_dir


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, f"_staged/{purpose}")
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stage_table`, for a table that only the ``with`` block reads.

    The folder, made here, is deleted when the block ends.  It is packed tighter than
    a table that stays, since all of it is written and read once or twice.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"_staged/{purpose}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
