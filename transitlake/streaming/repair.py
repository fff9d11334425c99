"""A streamed Silver GPS table that can be repaired while it is read.

The stream writes each micro-batch to a folder of its own.  It drops readings
that come behind its watermark, and it leaves many small files.  A repair cleans
Bronze as the batch job does, finds the dates on which the streamed rows differ,
and writes those dates, and all that have new small files, as new folders.

One small record then says which folder holds each date and which micro-batches
it replaces.  The record is a single file, so readers switch from the old rows to
the new ones at once.  Folders that a record no longer names stay for readers
that opened the table before; a retention job of the storage may remove them.
Only one repair runs at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from transitlake.operators import gps
from transitlake.sources.silver import read_partitioned, write_partitioned
from transitlake.sources.staging import temporary_table

KEY = ["vehicle_id", "timestamp"]
BATCH = "_lote"
RECORD = (T.StructType().add("versao", "long").add("data", "date").add("pasta", "string")
          .add("ate_lote", "long"))
REPORT = ("data date, linhas_stream bigint, linhas bigint, reconstruida boolean, "
          "arquivos bigint")


@dataclass(frozen=True)
class StreamedTable:
    """Silver GPS rows under ``root``: micro-batches, repaired dates and the record."""

    spark: SparkSession
    root: str
    schema: T.StructType

    def record(self) -> dict[date, tuple[str | None, int, int]]:
        """Folder, last replaced micro-batch and record number of each repaired date."""
        rows = read_partitioned(self.spark, f"{self.root}/_registro", RECORD, RECORD.names)
        latest = rows.groupBy("data").agg(
            F.max_by(F.struct("pasta", "ate_lote", "versao"), "versao").alias("r"))
        return {r.data: tuple(r.r) for r in latest.collect()}

    def repaired(self, record: dict, days: set[date] | None = None) -> DataFrame:
        """Rows of the repaired dates, or of some of them."""
        folders = [folder for day, (folder, _, _) in record.items()
                   if folder and (days is None or day in days)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/datas")
                .parquet(*folders).select(*self.schema.names))

    def streamed(self, record: dict) -> DataFrame:
        """Rows of the micro-batches that no repair has replaced, with their batch."""
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        rows = read_partitioned(self.spark, f"{self.root}/lotes", schema, schema.names)
        if not record:
            return rows
        # Both columns are partitions, so replaced folders are not even opened.
        until = F.create_map(*[F.lit(v) for day, (_, last, _) in record.items()
                               for v in (day, last)])
        return rows.filter(F.col(BATCH) > F.coalesce(F.try_element_at(until, "data"), F.lit(-1)))

    def read(self) -> DataFrame:
        """The table as it stands now."""
        record = self.record()
        return self.repaired(record).unionByName(self.streamed(record).drop(BATCH))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; writing it again after a restart replaces it.

        A reading that a repair has already restored from Bronze is left out.
        """
        record = self.record()
        if record:
            days = {r.data for r in batch.select("data").distinct().collect()}
            known = self.repaired(record, days).select(*KEY)
            batch = batch.join(known, KEY, "left_anti").select(*self.schema.names)
        write_partitioned(batch, f"{self.root}/lotes/{BATCH}={batch_id}", replace="all")

    def start(self, stream: DataFrame, available_now: bool = True,
              interval: str = "30 seconds") -> StreamingQuery:
        """Write a stream of Silver rows to the table, going on where it stopped."""
        trigger = {"availableNow": True} if available_now else {"processingTime": interval}
        return (stream.writeStream.option("checkpointLocation", f"{self.root}/_checkpoint")
                .foreachBatch(self.append).trigger(**trigger).start())


def _digest(rows: DataFrame) -> list[Column]:
    """Row count and an order-free checksum of all values but the processing time."""
    values = [c for c in rows.columns if c != "_processed_at"]
    return [F.count("*").alias("linhas"),
            F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("soma")]


def repair(table: StreamedTable, raw: DataFrame, vehicles: DataFrame, now: datetime) -> DataFrame:
    """Make the table hold what one cleaning of ``raw`` gives; one row per date.

    ``raw`` holds all readings that the stream has been given, and may hold more.
    ``linhas_stream`` counts the rows found on the date, ``reconstruida`` says
    whether they differed from the cleaned ones, and ``arquivos`` counts the data
    files afterwards.  Dates whose rows are right and lie in one folder are left
    alone, so a second repair writes nothing.
    """
    spark, record = table.spark, table.record()
    # Batches written after this point stay with the stream.
    new = table.streamed(record)
    fresh = {r.data: r.last for r in new.groupBy("data").agg(F.max(BATCH).alias("last")).collect()}
    last = max([*fresh.values(), *(until for _, until, _ in record.values())], default=-1)
    found = table.repaired(record).unionByName(new.filter(F.col(BATCH) <= last).drop(BATCH))
    with temporary_table(gps.clean_gps(raw, vehicles, now), "gps_repair") as clean:
        before = found.groupBy("data").agg(*_digest(found))
        after = clean.groupBy("data").agg(*_digest(clean))
        days = after.alias("a").join(before.alias("b"), "data", "full").select(
            "data", F.coalesce("b.linhas", F.lit(0)).alias("before"),
            F.coalesce("a.linhas", F.lit(0)).alias("after"),
            (~F.col("a.linhas").eqNullSafe(F.col("b.linhas"))
             | ~F.col("a.soma").eqNullSafe(F.col("b.soma"))).alias("differs")).collect()
        stale = {d.data: d.after for d in days if d.differs or d.data in fresh}
        if stale:
            version = f"{table.root}/datas/versao={uuid.uuid4().hex}"
            write_partitioned(clean.filter(F.col("data").isin(*stale)), version,
                              sort_within=KEY, replace="all")
            number = 1 + max((n for _, _, n in record.values()), default=0)
            rows = [(number, day, f"{version}/data={day}" if left else None, last)
                    for day, left in stale.items()]
            (spark.createDataFrame(rows, RECORD).coalesce(1)
             .write.mode("append").parquet(f"{table.root}/_registro"))
    stored = table.repaired(table.record()).select("data", F.input_file_name().alias("file"))
    files = {r.data: r.n for r in stored.groupBy("data").agg(
        F.count_distinct("file").alias("n")).collect()}
    return spark.createDataFrame([(d.data, d.before, d.after, d.differs, files[d.data])
                                  for d in days if d.after], REPORT)
