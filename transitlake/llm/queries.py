"""The corpus operators applied to a folder of corpus tables.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns
one row per document, page, conversation or shard with the figures that
describe what its operator did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import (
    clustering,
    decontamination,
    mixing,
    passages,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_shards,
    toxicity,
    url_filter,
)
from transitlake.llm.common import labelled_sample
from transitlake.session import shared_dir, table_path
from transitlake.sources.staging import stage_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _held_out(folds: int, fold: int) -> Column:
    """Documents whose labels are kept from training, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _verdicts(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the labels is held out."""
    docs, held_out = _read(spark, tables_dir, "documents"), _held_out(4, 2)
    labels = _read(spark, tables_dir, "labels").filter(~held_out)
    network = toxicity.fit(labelled_sample(docs, labels, "toxic", toxicity.TRAINING_DOCS))
    return _verdicts(toxicity.add_scores(docs, network), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs, held_out = _read(spark, tables_dir, "documents"), _held_out(5, 0)
    labels = _read(spark, tables_dir, "labels").filter(~held_out)
    machine = quality_model.fit(labelled_sample(docs, labels, "quality",
                                                quality_model.TRAINING_DOCS))
    return _verdicts(quality_model.add_scores(docs, machine), held_out)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    docs = _read(spark, tables_dir, "documents")
    measured = stage_table(quality_rules.measure(docs)
                           .select("doc_id", "lang", "source", "measures"), "quality_measures")
    judged = quality_rules.judge(measured, quality_rules.fit(measured))
    return judged.select("doc_id", "measures.*", "base_failed", "kept", "distance")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    plan = mixing.plan_mix(_read(spark, tables_dir, "documents"))
    each = plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("epochs")).alias("taken"), "source")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages found in every document."""
    found = decontamination.find_overlap(_read(spark, tables_dir, "documents"),
                                         _read(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, equal texts kept together."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("group"))
    placed = sharding.shard_documents(stage_table(docs, "document_sizes"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL filter lets every page in, and by which rule."""
    return url_filter.judge_urls(_read(spark, tables_dir, "pages"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in training order, in fixed-stride shards."""
    docs = _read(spark, tables_dir, "documents")
    return token_shards.write_order(docs, token_shards.default_ranks())


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    left = passages.remove_repeats(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str, k: int = 40, rounds: int = 5,
                       dims: int = 64) -> DataFrame:
    """The cluster of every vector of whole length, with the clusters' inertia."""
    vectors = clustering.integer_vectors(_read(spark, tables_dir, "embeddings"), "embedding", dims)
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = clustering.fit(vectors, k, rounds, first)
    schema = "cluster int, cluster_inertia long, inertia long, _centroid array<long>"
    if found is None:
        rows, members = [], vectors.select("vec_id", F.lit(0).alias("cluster"),
                                           F.lit(0).cast("long").alias("distance"))
    else:
        total = int(found.inertia.sum())
        rows = [(c, int(own), total, centre.tolist()) for c, (own, centre) in enumerate(
            zip(found.inertia, found.centroids, strict=True))]
        members = clustering.assign(found)
    centroids = spark.createDataFrame(rows, schema).withColumn(
        "centroid_sha256", F.sha2(F.array_join("_centroid", ","), 256)).drop("_centroid")
    # One row per centroid: their number is the parameter k.
    return members.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
