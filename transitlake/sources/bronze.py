"""Bronze area: raw event files as they land, and landing new events.

Two layouts exist.  Feeds land one JSON array (or a single object) per
file; Spark's own writer lands JSON Lines.  Array files are decoded whole
(``wholetext``) so each event keeps its index in the file as ``_pos``; every
field is decoded as text first and cast per field, so one bad value nulls
one field of one event instead of the whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.paths import landing_part

LANDING_KEYS = ("ano", "mes", "dia", "hora")
# Feeds send plain files; landed ones are compressed.
JSON_FILES = "*.{json,json.gz}"


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def _cast_field(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # Integral JSON numbers may arrive as '77.0'; accept integral values only.
        as_double = text.try_cast("double")
        return F.when(as_double == F.floor(as_double), as_double.try_cast(dtype))
    return text.try_cast(dtype)


def read_bronze_json(spark: SparkSession, root: str, schema: T.StructType,
                     layout: str = "array") -> DataFrame:
    """Read every ``*.json`` and ``*.json.gz`` file under ``root`` at any depth.

    Returns the schema's fields plus ``_file`` (object path) and ``_pos``
    (index in the file).  ``layout`` is ``array`` for feed files (a JSON
    array or one object per file) or ``lines`` for JSON Lines.  A file that
    is not valid JSON yields one row with null fields, so cleaning rejects
    it visibly; an empty array yields nothing; a missing folder yields no
    rows.
    """
    text_schema = _as_text(schema)
    try:
        if layout == "array":
            raw = (spark.read.option("recursiveFileLookup", True)
                   .option("pathGlobFilter", JSON_FILES).text(root, wholetext=True)
                   .select(F.col("_metadata.file_path").alias("_file"), "value"))
        elif layout == "lines":
            raw = (spark.read.option("recursiveFileLookup", True)
                   .option("pathGlobFilter", JSON_FILES).text(root)
                   .select(F.col("_metadata.file_path").alias("_file"), "value",
                           F.col("_metadata.file_block_start").alias("_block"),
                           F.monotonically_increasing_id().alias("_seq")))
        else:
            raise ValueError(f"layout must be 'array' or 'lines', not {layout!r}")
    except Exception as err:  # a missing folder is an empty source, not a failure
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        empty = T.StructType([*schema.fields, T.StructField("_file", T.StringType()),
                              T.StructField("_pos", T.LongType())])
        return spark.createDataFrame([], empty)
    if layout == "array":
        return _decode_arrays(raw, schema)
    rows = raw.select("_file", F.from_json("value", text_schema).alias("_e"),
                      F.row_number().over(
                          Window.partitionBy("_file").orderBy("_block", "_seq")).alias("_pos"))
    return _typed(rows.withColumn("_pos", F.col("_pos") - 1), schema)


def _typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.select(*[_cast_field(F.col("_e")[f.name], f.dataType).alias(f.name)
                         for f in schema.fields],
                       "_file", F.col("_pos").cast("bigint").alias("_pos"))


def _decode_arrays(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Whole-file text (``_file``, ``value``) to one row per event."""
    events = _events(_as_text(schema))
    return _typed(raw.select("_file", F.posexplode(events).alias("_pos", "_e")), schema)


def _events(text_schema: T.StructType) -> Column:
    """The events in ``value``, the text of a file with a JSON array or object."""
    body = F.trim(F.col("value"))
    events = F.when(body.startswith("["), F.from_json(body, T.ArrayType(text_schema))) \
        .otherwise(F.array(F.from_json(body, text_schema)))
    # A file that does not decode becomes one all-null event.
    return F.coalesce(events, F.array(F.lit(None).cast(text_schema)))


def read_event_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Events of the named files, with ``_file``, ``_pos`` and ``_origin`` (the file read).

    Files that Spark landed (``part-...``) hold one event a line; any other is a
    feed's file with one JSON array or object.  An event's own ``_file`` and
    ``_pos`` count; without them they are the file read and the index in it.
    """
    own = T.StructType([*schema.fields, T.StructField("_file", T.StringType()),
                        T.StructField("_pos", T.LongType())])
    text = _as_text(own)
    lines, feeds = [], []
    for path in paths:
        (lines if path.rsplit("/", 1)[-1].startswith("part-") else feeds).append(path)
    origin = F.col("_metadata.file_path").alias("_origin")
    parts = []
    if lines:
        parts.append(spark.read.schema(text).json(lines).select(
            origin, F.lit(None).cast("int").alias("_index"), F.struct(*text.names).alias("_e")))
    if feeds:
        whole = spark.read.text(feeds, wholetext=True).select(origin, "value")
        parts.append(whole.select("_origin", F.posexplode(_events(text)).alias("_index", "_e")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*own.fields,
                                                       T.StructField("_origin", T.StringType())]))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.select(*[_cast_field(F.col("_e")[f.name], f.dataType).alias(f.name)
                         for f in schema.fields],
                       F.coalesce("_e._file", "_origin").alias("_file"),
                       F.coalesce(F.col("_e._pos").try_cast("long"), "_index").alias("_pos"),
                       "_origin")


def read_bronze_stream(spark: SparkSession, root: str, schema: T.StructType,
                       layout: str = "array", max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Stream Bronze JSON files as they land under ``root`` (any depth).

    Same columns as :func:`read_bronze_json`.  Array files are read whole, so
    ``_pos`` is the event's index in its file; for JSON Lines the position is
    not known to a stream and ``_pos`` is null (stream dedup keeps any copy).
    """
    reader = spark.readStream.option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", JSON_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if layout == "array":
        raw = reader.text(root, wholetext=True) \
            .select(F.col("_metadata.file_path").alias("_file"), "value")
        return _decode_arrays(raw, schema)
    if layout != "lines":
        raise ValueError(f"layout must be 'array' or 'lines', not {layout!r}")
    rows = reader.schema(_as_text(schema)).json(root).select(
        F.col("_metadata.file_path").alias("_file"), F.struct("*").alias("_e"),
        F.lit(None).cast("bigint").alias("_pos"))
    return _typed(rows, schema)


def landing_columns(path_col: str = "_file", keys: Sequence[str] = LANDING_KEYS) -> list[Column]:
    """Folder values (ano, mes, dia, hora) taken from each row's object path."""
    return [landing_part(path_col, k).alias(k) for k in keys]


def land_bronze_json(events: DataFrame, root: str, source: str, payload: Sequence[str],
                     keys: Sequence[str] = LANDING_KEYS) -> str:
    """Append events as JSON under ``<root>/<source>/ano=/mes=/dia=[/hora=]``.

    ``events`` must carry the folder values as columns named by ``keys``.
    Appending never replaces landed files: every write adds files with new
    names, so landing the same input twice doubles the rows.  Rows are
    rebalanced on the folder values first, so each folder gets few files and
    a heavy hour is split over several tasks.  Files are gzipped: events repeat
    their field names and folders, so this takes most of their size away.
    ``root`` may be a local folder or an object-store URI.
    """
    target = f"{root.rstrip('/')}/{source}"
    (events.select(*payload, *keys).hint("rebalance", *keys)
     .write.mode("append").option("compression", "gzip").partitionBy(*keys).json(target))
    return target


def read_landed_json(spark: SparkSession, root: str, source: str, schema: T.StructType,
                     keys: Sequence[str] = LANDING_KEYS) -> DataFrame:
    """Read back landed JSON Lines with folder values as text columns."""
    full = T.StructType([*schema.fields, *[T.StructField(k, T.StringType()) for k in keys]])
    return spark.read.schema(full).json(f"{root.rstrip('/')}/{source}")
