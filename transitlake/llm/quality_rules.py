"""Quality rules: fixed limits plus robust multivariate outliers.

Every document is measured (words, characters, symbols, repeated lines and
repeated word triples).  Documents that break a fixed limit are rejected; the
others are compared with their own kind.  For each language and source the
transformed measures get a minimum-covariance-determinant estimate of centre
and covariance, which outliers cannot pull, and a document far from the centre
by Mahalanobis distance is rejected.

All of it is DataFrame functions.  The measures of a text are taken in its own
row; estimates come from sums and quantile sketches that Spark combines before
the shuffle, so a source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.common import WORD, bind
from transitlake.sources.staging import stage_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Least standard deviation of each transformed measure.  Most clean documents
# have no symbols or repeats at all, which would make the covariance singular
# and any first symbol an outlier.
SPREAD_FLOORS = (0.5, 0.3, 0.15, 0.5, 0.15)
DIMENSIONS = len(SPREAD_FLOORS)
# Median of the chi-squared distribution with five degrees of freedom, to
# which squared distances of clean documents are scaled.
CHI2_MEDIAN = 4.351
# Fewer documents than these say nothing about what is usual for their kind.
LEAST_DOCUMENTS = 10 * DIMENSIONS


def _repeat_words(words: Column) -> Column:
    """Words inside a three-word window that the text has twice or more.

    Sorted longs bring equal windows together: the high bits are a hash of the
    window, the low bits its place, as many as the text's length needs.
    Neighbours with equal hashes are held against each other word by word.
    """
    bits = F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int")

    def repeated(packed: Column, bits: Column) -> Column:
        def hash_of(value: Column) -> Column:
            return F.call_function("shiftrightunsigned", value, bits)

        def place_of(value: Column) -> Column:
            return (value - F.call_function("shiftleft", hash_of(value), bits)).cast("int")

        def same(a: Column, b: Column) -> Column:
            equal = hash_of(a) == hash_of(b)
            for k in range(3):
                equal = equal & (F.get(words, place_of(a) + k) == F.get(words, place_of(b) + k))
            return F.coalesce(equal, F.lit(False))

        return F.sort_array(F.transform(F.filter(packed, lambda w, k: same(
            w, F.get(packed, k - 1)) | same(w, F.get(packed, k + 1))), place_of))

    def covered(starts: Column) -> Column:
        # Each start adds the words up to the next start, three at most.
        gaps = F.transform(starts, lambda s, k: F.least(
            F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(bits: Column) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        packed = F.sort_array(F.transform(firsts, lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits) + i))
        return bind(bind(packed, lambda p: repeated(p, bits)), covered)

    return bind(bits, count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``measures`` (:data:`MEASURES`, longs) of each whole text.

    A null text counts as empty: all measures are 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    words = F.filter(F.split(value, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def all_of(w: Column) -> Column:
        figures = (F.size(w), F.length(F.array_join(w, "")),
                   F.length(F.regexp_replace(value, f"[^{SYMBOLS}]+", "")),
                   bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
                   _repeat_words(w))
        return F.struct(*[f.cast("long").alias(name) for f, name in zip(figures, MEASURES)])

    return docs.withColumn("measures", bind(words, all_of))


def base_failed(m: Column) -> Column:
    """Whether the measures break a fixed limit: too short or too repetitive."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _vector(m: Column) -> list[Column]:
    """The measures on scales where clean documents look roughly normal."""
    words = F.greatest(m["n_words"], F.lit(1)).cast("double")
    return [F.log1p(m["n_words"].cast("double")), m["word_chars"] / words,
            F.sqrt(m["n_symbols"] / words), F.log1p(m["n_dup_lines"].cast("double")),
            F.sqrt(m["n_repeat_words"] / words)]


def _total(terms: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _inverse(matrix: Column) -> Column:
    """Inverse of a positive definite matrix held row by row in one array, by
    Gauss-Jordan elimination in place."""
    def eliminate(k: int) -> Callable[[Column], Column]:
        def step(m: Column) -> Column:
            pivot = m[k * DIMENSIONS + k]

            def cell(value: Column, at: Column) -> Column:
                i, j = F.floor(at / DIMENSIONS).cast("int"), at % DIMENSIONS
                in_row, in_column = m[k * DIMENSIONS + j], m[i * DIMENSIONS + k]
                return (F.when((i == k) & (j == k), 1 / pivot).when(i == k, in_row / pivot)
                        .when(j == k, -in_column / pivot)
                        .otherwise(value - in_column * in_row / pivot))

            return F.transform(m, cell)
        return step

    for k in range(DIMENSIONS):
        matrix = bind(matrix, eliminate(k))
    return matrix


def _distance(x: Column, centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of a vector from its group's centre."""
    axes = range(DIMENSIONS)
    return bind(F.transform(x, lambda v, i: v - centre[i]), lambda d: _total(
        d[i] * _total(precision[i * DIMENSIONS + j] * d[j] for j in axes) for i in axes))


def _estimate(groups: DataFrame, centre: list[Column], covariance: list[Column]) -> DataFrame:
    """``centre`` and ``precision`` of each group, on the floors of the spread,
    which keep the inverse finite where the chosen documents agree in a measure."""
    held = [c + SPREAD_FLOORS[k // DIMENSIONS] ** 2 if k % (DIMENSIONS + 1) == 0 else c
            for k, c in enumerate(covariance)]
    return groups.select("_kind", F.array(*centre).alias("centre"),
                         _inverse(F.array(*held)).alias("precision")).checkpoint()


def _kinds(measured: DataFrame, min_group: int) -> DataFrame:
    """The group (``_kind``) that each language and source is judged with.

    A pair with few documents joins the other small ones of its language, and
    small languages join each other.
    """
    lang = Window.partitionBy("_lang", "_small")
    counts = (measured.groupBy("_lang", "_source").count()
              .withColumn("_small", F.col("count") < min_group)
              .withColumn("_pooled", F.sum("count").over(lang)))
    return counts.select("_lang", "_source", F.when(
        ~F.col("_small"), F.struct(F.lit(0).alias("level"), F.col("_lang").alias("lang"),
                                   F.col("_source").alias("source"))).when(
        F.col("_pooled") >= min_group,
        F.struct(F.lit(1).alias("level"), F.col("_lang").alias("lang"),
                 F.lit(None).cast("string").alias("source"))).otherwise(
        F.struct(F.lit(2).alias("level"), F.lit(None).cast("string").alias("lang"),
                 F.lit(None).cast("string").alias("source"))).alias("_kind"))


def _same_kind() -> Column:
    return (F.col("_lang").eqNullSafe(F.col("_g_lang"))
            & F.col("_source").eqNullSafe(F.col("_g_source")))


def fit(measured: DataFrame, lang: str = "lang", source: str = "source",
        share: float = 0.75, steps: int = 4, min_group: int = 200) -> DataFrame:
    """Robust estimates, one row for each language and source.

    ``measured`` needs the columns ``lang``, ``source`` and ``measures`` and is
    read several times, so pass a stored table.  Starting from medians, each
    step keeps the ``share`` of a group's documents nearest to its centre and
    takes mean and covariance of those, which never raises the determinant.
    Documents that fail a fixed limit take no part.
    """
    sample = (measured.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"),
                              "measures")
              .filter(~base_failed(F.col("measures"))))
    kinds = _kinds(sample, min_group).checkpoint()
    named = kinds.select(F.col("_lang").alias("_g_lang"), F.col("_source").alias("_g_source"),
                         "_kind")
    points = (sample.join(named, _same_kind())
              .select("_kind", F.array(*_vector(F.col("measures"))).alias("x")))
    axes, x = range(DIMENSIONS), F.col("x")
    cells = [(i, j) for i in axes for j in axes]
    quartiles = points.groupBy("_kind").agg(*[
        F.percentile_approx(x[i], [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in axes])
    # The quartiles of a normal distribution lie 1.349 deviations apart.
    spread = [F.pow((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, F.lit(2)) for i in axes]
    estimates = _estimate(quartiles, [F.col(f"_q{i}")[1] for i in axes],
                          [spread[i] if i == j else F.lit(0.0) for i, j in cells])
    for _ in range(steps):
        near = points.join(estimates, "_kind").select(
            "_kind", "x", _distance(x, F.col("centre"), F.col("precision")).alias("_d"))
        limits = near.groupBy("_kind").agg(
            F.percentile_approx("_d", share, 1000).alias("_limit"))
        moments = near.join(limits, "_kind").filter("_d <= _limit").groupBy("_kind").agg(
            *[F.avg(x[i]).alias(f"_m{i}") for i in axes],
            *[F.avg(x[i] * x[j]).alias(f"_p{i}{j}") for i, j in cells if i <= j])
        estimates = _estimate(moments, [F.col(f"_m{i}") for i in axes], [
            F.col(f"_p{min(i, j)}{max(i, j)}") - F.col(f"_m{i}") * F.col(f"_m{j}")
            for i, j in cells])
    scale = points.join(estimates, "_kind").groupBy("_kind").agg(F.percentile_approx(
        _distance(x, F.col("centre"), F.col("precision")), 0.5, 1000).alias("_median"),
        F.count("*").alias("_documents")).filter(F.col("_documents") >= LEAST_DOCUMENTS)
    return (kinds.join(estimates, "_kind").join(scale, "_kind").select(
        F.col("_lang").alias("_g_lang"), F.col("_source").alias("_g_source"), "centre",
        "precision", F.greatest(F.col("_median") / CHI2_MEDIAN, F.lit(1.0)).alias("_scale"))
        .checkpoint())


def judge(measured: DataFrame, estimates: DataFrame, cutoff: float = 20.5,
          lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to measured documents.

    ``distance`` is the squared Mahalanobis distance to the document's kind,
    null where too few documents passed the fixed limits to tell what is usual.
    ``kept`` is false for documents that fail a limit or lie beyond ``cutoff``.
    """
    kind = (F.col(lang).eqNullSafe(F.col("_g_lang"))
            & F.col(source).eqNullSafe(F.col("_g_source")))
    m = F.col("measures")
    far = _distance(F.array(*_vector(m)), F.col("centre"), F.col("precision"))
    return (measured.join(estimates, kind, "left")
            .withColumns({"base_failed": base_failed(m), "distance": far / F.col("_scale")})
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))
            .drop("_g_lang", "_g_source", "centre", "precision", "_scale"))


def keep_good(docs: DataFrame, cutoff: float = 20.5) -> DataFrame:
    """The documents that pass all rules, with their own columns.

    ``docs`` needs ``text``, ``lang`` and ``source``, any of them null.  Texts
    are measured once for the estimates and again when they are judged, which
    costs less than moving them; equal rows are judged alike.  An empty table
    gives an empty table.
    """
    packed = measure(docs.select(F.struct("*").alias("doc"), "text", "lang", "source"))
    estimates = fit(stage_table(packed.select("lang", "source", "measures"), "quality_measures"))
    return judge(packed, estimates, cutoff).filter("kept").select("doc.*")
