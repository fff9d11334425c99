"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  :func:`run` stores the result of every stage in the shared
checkpoint folder, so a lost executor costs no more than the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.llm import decontamination, mixing, quality_rules, simhash, token_shards
from transitlake.session import shared_dir, table_path
from transitlake.sources.staging import stage_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or lie far from their kind."""
    shared_dir(spark)
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    shared_dir(spark)
    return simhash.keep_first_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, in the order of the mix."""
    shared_dir(spark)
    return mixing.mix_sources(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in training order, in binary shards of fixed stride."""
    shared_dir(spark)
    return token_shards.write_order(docs, token_shards.default_ranks())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_to_weights),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the shards."""
    shared_dir(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus/{name}")
    return docs
