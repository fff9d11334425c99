"""Reading the raw tables of a folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.contracts import RAW_SCHEMAS
from transitlake.session import table_path, use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table (``<tables_dir>/<name>.parquet``).

    Known tables are read with their declared schema, so a file that drifts
    from it fails loudly instead of silently changing types downstream.
    Column pruning and filter pushdown reach the Parquet scan as usual.
    """
    use_utc(spark)
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
