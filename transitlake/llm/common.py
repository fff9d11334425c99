"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression named inside a lambda of a higher-order function would
    otherwise be computed again for each array element.
    """
    return F.transform(F.array(value), body)[0]


def running_total(df: DataFrame, value: str, bucket: str, order: Sequence[str], out: str,
                  within: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and with this one.

    Rows stand in the order of ``bucket`` and then ``order``, apart for each
    value of ``within`` (columns without nulls).  Only one bucket is sorted in
    a task: the totals of the buckets before it are summed apart and joined,
    so a group may hold any share of the rows.
    """
    keys = [*within, bucket]
    earlier = Window.partitionBy(*within).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(value).alias("_in_bucket"))
               .select(*keys, F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0))
                       .alias("_sum_before")))
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_sum_in_bucket", F.sum(value).over(upto)).join(offsets, keys)
            .withColumn(out, F.col("_sum_before") + F.col("_sum_in_bucket")).drop("_sum_before", "_sum_in_bucket"))


def hash_share(value: Column, share: float) -> Column:
    """Whether a hash (a long) is in the lowest ``share`` of all hashes."""
    return value / F.lit(2.0 ** 64) + 0.5 < F.lit(share) if share < 1 else F.lit(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most about ``limit`` documents with a non-null ``label``.

    The sample is chosen among the labels by a hash of ``doc_id``, so only its
    ids, which ``limit`` bounds, are sent to the documents.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", label)
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.filter(hash_share(F.xxhash64("doc_id"), share))
    return docs.join(F.broadcast(chosen), "doc_id")
