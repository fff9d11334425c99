"""URL filtering: host and path rules first, a learned verdict elsewhere.

A rule names a host and a path prefix; it covers the host's subdomains, and the
longest rule that fits decides.  The URLs that rules decide are the labelled
examples of a gradient-boosted tree model on lexical features, which judges
all other URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.common import bind, hash_share
from transitlake.sources.staging import stage_table

# (verdict, host with path prefix)
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
FEATURES = ("length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio",
            "hyphens", "entropy", "parameters", "secure", "suffix_rate", "label_rate")
# Labelled URLs that a model is trained on, at most.
TRAINING_URLS = 50_000
# Labelled URLs of average outcome that every statistic of a suffix starts from.
PRIOR_URLS = 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]
               ) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        name = F.when(fits, rule).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of a short string."""
    length = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (
        length - F.length(F.replace(text, c, F.lit("")))) / length)
    return F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0),
                       lambda total, p: total - p * F.log2(p))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add what a URL's letters tell; a null URL counts as empty."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    figures = {
        "length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": F.size(F.split(host, r"\.")), "path_depth": F.size(F.split(path, "/")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]+", "")) / size,
        "hyphens": F.length(F.regexp_replace(url, "[^-]+", "")),
        "entropy": F.when(F.length(url) > 0, bind(url, _entropy)).otherwise(0.0),
        "parameters": F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "[&=]")),
        "secure": url.startswith("https:"),
    }
    return urls.withColumns({k: v.cast("double") for k, v in figures.items()})


def _add_rates(urls: DataFrame) -> DataFrame:
    """Add how often labelled URLs with the same suffix are blocked, for the
    last label of the host and for the last two; 0.5 for unknown suffixes."""
    suffix = F.element_at(F.split("host", r"\."), -1)
    urls = urls.withColumns({"_suffix": suffix, "_domain": F.substring_index("host", ".", -2)})
    for key, name in (("_suffix", "suffix_rate"), ("_domain", "label_rate")):
        rate = (F.sum(F.col("blocked")) + PRIOR_URLS / 2) / (F.count("*") + PRIOR_URLS)
        known = stage_table(urls.filter("blocked is not null").groupBy(F.col(key).alias("_key"))
                            .agg(rate.alias(name)), "url_suffixes")
        urls = urls.join(known, F.col(key) == F.col("_key"), "left").drop("_key").fillna(
            0.5, [name])
    return urls.drop("_suffix", "_domain")


def train(labelled: DataFrame, seed: int = 42) -> PipelineModel | None:
    """Boosted trees from features and ``blocked``; None without both outcomes.

    More than :data:`TRAINING_URLS` examples are thinned out by a hash of the URL.
    """
    counts = dict(labelled.groupBy("blocked").count().collect())
    if len(counts) < 2:
        return None
    share = min(1.0, TRAINING_URLS / sum(counts.values()))
    chosen = labelled.filter(hash_share(F.xxhash64("url", F.lit(seed)), share))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, stepSize=0.3, seed=seed)
    return PipelineModel([features, trees.fit(features.transform(chosen))])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5
               ) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    ``verdict`` is ``allow`` or ``block``: the rule's where one fits, else
    ``block`` for a ``score`` (the model's, null under a rule) of ``threshold``
    or more.  Without examples of both outcomes the score is 0.5 and pages are
    allowed.  A null URL has an empty host and path; repeated rows stay.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "_verdict": verdict}).withColumn(
        "blocked", (F.col("_verdict") == "block").cast("double"))
    urls = stage_table(_add_rates(lexical_features(urls)), "url_features")
    model = train(urls.filter("rule is not null"))
    if model is None:
        scored = urls.withColumn("_block", F.lit(0.5))
        threshold = 1.0
    else:
        scored = model.transform(urls).withColumn("_block", vector_to_array("probability")[1])
    learned = F.when(F.col("_block") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("_verdict", learned).alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("_block")).alias("score"))
