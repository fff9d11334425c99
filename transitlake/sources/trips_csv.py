"""Daily trip extracts landed as CSV in the Bronze area.

An extract covers a half-open range of trip dates; the date filter is applied to
the source scan (Parquet here, a pushed predicate for JDBC).  Each row lands under
``viagens/ano=/mes=/dia=`` of its extract's date, with ``_file`` (the extract) and
``_pos`` (its place there), which tell the versions of a trip apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.contracts import RAW_SCHEMAS, TRIP_FIELDS
from transitlake.sources.bronze import landing_columns

RECORD_COLUMNS = tuple(n for n, _ in TRIP_FIELDS)
COLUMNS = (*RECORD_COLUMNS, "_file", "_pos")
_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    # A quote inside a value is doubled, so that a backslash stays as it is.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def select_range(trips: DataFrame, since: date, until: date) -> DataFrame:
    """Rows with ``since <= trip_date < until``, all versions and repeats."""
    return trips.filter((F.col("trip_date") >= F.lit(since)) & (F.col("trip_date") < F.lit(until)))


def stamp_extract(trips: DataFrame, day: date) -> DataFrame:
    """Mark rows read from the operational database as the extract of ``day``."""
    name = f"viagens/ano={day:%Y}/mes={day:%m}/dia={day:%d}/trips_{day:%Y%m%d}_f00.csv"
    return trips.withColumns({"_file": F.lit(name), "_pos": F.monotonically_increasing_id()})


def land_trips_csv(trips: DataFrame, root: str) -> str:
    """Append extracted trips as gzipped CSV with a header, under their extracts' dates.

    ``trips`` carries ``_file``, whose folders name the extract's date.
    """
    target = f"{root.rstrip('/')}/viagens"
    keys = ("ano", "mes", "dia")
    (trips.select(*COLUMNS, *landing_columns("_file", keys)).hint("rebalance", *keys)
     .write.mode("append").options(**_CSV_OPTIONS).option("compression", "gzip")
     .partitionBy(*keys).csv(target))
    return target


# Quoted empty fields are read through this marker so that an empty string
# stays distinct from a null, which is written as an unquoted empty field.
_EMPTY_MARK = "\u0000"


def read_trips_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read landed trip extracts, files or folders, with their explicit schema."""
    schema = RAW_SCHEMAS["trips"]
    df = (spark.read.schema(schema).options(**_CSV_OPTIONS)
          .option("emptyValue", _EMPTY_MARK).option("multiLine", "true")
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{csv,csv.gz}")
          .csv(paths if isinstance(paths, str) else list(paths)))
    text = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       if c in text else F.col(c) for c in COLUMNS])


def read_trips_jdbc(spark: SparkSession, url: str, table: str, since: date, until: date,
                    properties: dict[str, str] | None = None,
                    partitions: int = 8) -> DataFrame:
    """Read one extract range of the operational trip table over JDBC.

    The date range is pushed to the database as a filter, and the read is
    split into ``partitions`` parallel range queries on ``trip_date`` (the
    table's date index serves each).  The result has the trip table's
    columns; :func:`stamp_extract` makes it an extract that can be landed.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", "trip_date")
              .option("lowerBound", since.isoformat()).option("upperBound", until.isoformat())
              .option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return select_range(reader.load(), since, until).select(*RECORD_COLUMNS)
