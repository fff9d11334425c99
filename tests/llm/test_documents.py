"""Operators that judge, place or choose documents, against brute force."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.builders import documents, odd_documents, prose
from transitlake.llm import decontamination, mixing, quality_rules, sharding, simhash
from transitlake.llm.components import connected_components


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1
               for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    texts = [None, "", "a b c a b c", "a a a a", "x|y\n\nx|y\n x|y\nx|y", "a\x0bb\x85c d", prose(1, 500),
             "b c d " * 40 + "<%>"]
    got = quality_rules.measure(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r["measures"]) for r in got] == [_measures(t) for t in texts]


def test_outliers_go_and_their_own_kind_stays(spark):
    clean = [prose(k, 80 + k % 40) for k in range(300)]
    broken = [re.sub(r"(\w+)", r"\1%%%", prose(k, 90)) for k in range(300, 310)]
    kept = quality_rules.keep_good(documents(spark, clean + broken))
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert not ids & set(range(300, 310))
    assert len(ids) >= 297


def test_quality_rules_on_odd_rows(spark):
    docs = odd_documents(spark)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [3, 5, 5, 7]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " ", "One", "a b c", "a b c d", "A b\tc d e f g", prose(2, 300)])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == _fingerprint(text)


def _roots(fps):
    """Smallest index reachable over links of at most four bits."""
    root = list(range(len(fps)))
    for _ in fps:
        for a in range(len(fps)):
            near = np.bitwise_count(fps ^ fps[a]) <= simhash.MAX_BITS
            low = min(r for r, n in zip(root, near) if n)
            root = [low if n else r for r, n in zip(root, near)]
    return root


@pytest.mark.parametrize("tile", [simhash.TILE, 10])
def test_anchors_lose_no_link(spark, tile):
    random = np.random.default_rng(7)
    fps = random.integers(0, 2**64, 12, np.uint64)
    for _ in range(70):  # chains of fingerprints that differ in up to five bits
        flips = random.choice(64, random.integers(1, 6), replace=False).astype(np.uint64)
        fps = np.append(fps, fps[random.integers(len(fps))] ^ np.bitwise_or.reduce(np.uint64(1) << flips))
    fps = np.unique(fps)
    frame = spark.createDataFrame([(int(v),) for v in fps.view(np.int64)], "fp long")
    found = connected_components(simhash.linked_fingerprints(frame, tile))
    groups = {r["node"]: r["root"] for r in found.collect()}
    got = [groups.get(int(v), int(v)) for v in fps.view(np.int64)]
    same = np.array(_roots(fps))
    assert np.array_equal(np.equal.outer(got, got), np.equal.outer(same, same))


def test_one_copy_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [0, 3, 4, 5, 6]
    assert simhash.keep_first_copies(docs.limit(0)).count() == 0


def _overlap(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    words, hit, met = split(text), set(), set()
    for item, content in items:
        theirs = split(content)
        n = min(10, len(theirs))
        windows = {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in windows:
                hit |= set(range(k, k + n))
                met.add(item)
    return len(words), len(hit), met


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 40])
def test_overlap_matches_a_plain_search(spark, block_words):
    items = [(k, prose(k, 25)) for k in range(6)] + [(6, "Three short words"), (7, None), (8, ""), (9, prose(0, 25))]
    cut = prose(1, 25).split()
    texts = [prose(50, 40) + " " + prose(0, 25).upper() + ", tail", " ".join(cut[3:13]), " ".join(cut[3:12]),
             "x three, SHORT words y", None, "", prose(2, 25) + " " + prose(3, 25), "a " * 30]
    docs = documents(spark, [*texts, texts[0]])
    docs = docs.unionByName(docs.filter("doc_id = 0"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_overlap(docs, benchmark, block_words).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = texts[r["doc_id"] % len(texts)]
        assert (r["n_words"], r["n_hit"], set(r["items"])) == _overlap(text, items)
    clean = decontamination.drop_contaminated(docs, benchmark, block_words)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 4, 5, 7]
    assert decontamination.find_overlap(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_mix_reaches_its_targets_and_repeats_nothing_too_often(spark):
    sources = (["big"] * 300 + ["mid"] * 60 + ["tiny"] * 5) + [None] * 40
    docs = documents(spark, [prose(k, 5 + k % 20) for k in range(len(sources))], sources)
    plan = mixing.plan_mix(docs).toPandas()
    total = plan["size"].sum()
    by_source = plan.assign(taken=plan["size"] * plan["epochs"]).groupby("source", dropna=False)
    for _, rows in by_source:
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 25
        assert rows["target"].iloc[0] <= 3 * rows["size"].sum() + 1e-6
    assert by_source["target"].first().sum() == pytest.approx(total)
    assert plan["epochs"].max() <= 3
    again = mixing.plan_mix(docs.repartition(5)).toPandas()
    assert dict(zip(plan.doc_id, plan.epochs)) == dict(zip(again.doc_id, again.epochs))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in mixed.select("doc_id").collect()) == {
        k: v for k, v in zip(plan.doc_id, plan.epochs) if v}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mix_leaves_no_gap_that_a_document_fits(spark, seed):
    sizes = [400 if k % 20 == 0 else 3 + k % 9 for k in range(240)]
    docs = documents(spark, [prose(k, n) for k, n in enumerate(sizes)])
    plan = mixing.plan_mix(docs, seed=seed).toPandas()
    for _, rows in plan.groupby("source"):
        gap = rows["target"].iloc[0] - (rows["size"] * rows["epochs"]).sum()
        assert gap >= -1e-6
        assert not ((rows["epochs"] < 3) & (rows["size"] <= gap)).any()


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.plan_mix(docs).agg(F.sum("rows")).first()[0] == docs.count()
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups_together(spark):
    sizes = [(k, 10 + k * 7 % 90, None if k % 5 else k % 40) for k in range(600)]
    sizes += [(k, 50, 1000) for k in range(600, 1000)]  # a group larger than a shard
    docs = spark.createDataFrame(sizes, "doc_id long, size long, `group` long")
    placed = sharding.shard_documents(docs, shards=8).toPandas()
    assert sorted(placed.doc_id) == list(range(1000))
    load = placed.groupby("shard")["size"].sum()
    assert len(load) == 8 and load.max() - load.min() <= 200
    for _, rows in placed.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    linked = placed[placed.group < 1000].groupby("group").shard.nunique()
    assert (linked > 1).sum() <= 2
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("case", ["hot", "linked", "large"])
def test_groups_stay_whole_where_shards_are_full(spark, case):
    groups = {"hot": [-1 if k % 3 == 0 else k // 6 for k in range(6000)],  # a third in one group
              "linked": [k // 2 for k in range(6000)],  # every document has a copy
              "large": [k % 40 for k in range(6000)]}[case]  # groups of a fifth of a shard
    docs = spark.createDataFrame(list(enumerate(groups)), "doc_id long, `group` long").withColumn(
        "size", F.lit(50).cast("long"))
    placed = sharding.shard_documents(docs, shards=8).toPandas()
    load = placed.groupby("shard")["size"].sum()
    assert len(load) == 8 and load.max() - load.min() <= 100
    spread = placed.groupby("group").shard.nunique()
    # At most one group is cut at each border of two shards.
    assert (spread.drop(-1, errors="ignore") > 1).sum() <= 7
    assert spread.get(-1, 0) <= 3
