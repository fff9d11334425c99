"""Trained models by held-out accuracy, formats by exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.builders import documents, odd_documents, prose
from transitlake.llm import chat, quality_model, token_shards, toxicity, url_filter
from transitlake.llm.common import hash_share
from transitlake.llm.words import find_words


def _numeric_slope(loss, array, cell, step=1e-5):
    kept = array[cell]
    array[cell] = kept + step
    high = loss()
    array[cell] = kept - step
    low = loss()
    array[cell] = kept
    return (high - low) / (2 * step)


def test_network_gradients(monkeypatch):
    monkeypatch.setattr(np, "float32", np.float64)
    w = {name: v.astype(np.float64) for name, v in toxicity.initial_weights(1).items()}
    x = np.random.default_rng(0).normal(size=(toxicity.WINDOW, 5, toxicity.INPUTS))
    y = np.array([0, 1, 0, 1, 1.0])

    def loss():
        p = toxicity._sigmoid(toxicity._forward(w, x)[0])
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = toxicity.gradients(w, x, y)
    for name, value in w.items():
        cell = tuple(np.array(value.shape) // 2)
        assert slopes[name][cell] == pytest.approx(_numeric_slope(loss, value, cell), rel=1e-3, abs=1e-8)


def _insulting(seed, words):
    """Made-up toxic text: prose with a few invented insults."""
    text = prose(seed, words).split(" ")
    for k in range(0, len(text), 25):
        text.insert(k, random.Random(seed + k).choice(["grobnik", "grobnok!", "Zlurf", "zlurfen"]))
    return " ".join(text)


def test_toxicity_of_new_texts_and_odd_rows(spark):
    texts = [_insulting(k, 120) if k % 4 == 0 else prose(k, 120) for k in range(240)]
    labels = np.array([k % 4 == 0 for k in range(240)], float)
    network = toxicity.train(texts, labels)
    # The insult stands behind many clean words: scores cover whole texts.
    new = [prose(900, 3000) + " " + _insulting(901, 40), prose(902, 3000)]
    scores = network.score(new)
    assert scores[0] >= 0.3 > scores[1]
    odd = toxicity.add_scores(odd_documents(spark), network).collect()
    assert len(odd) == 9 and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.train([], np.array([])).score([None, "a"]).tolist() == [0.5, 0.5]


def test_toxicity_reads_all_of_a_word():
    texts = [_insulting(k, 120) if k % 4 == 0 else prose(k, 120) for k in range(240)]
    network = toxicity.train(texts, np.array([k % 4 == 0 for k in range(240)], float))
    # Made up: the insult ends a new compound, or stands in a passage without spaces.
    passage = "\u4eca\u65e5\u306f\u5929\u6c17" * 5
    scores = network.score([prose(900, 40) + " qqqqqqgrobnik", passage + "grobnik" + passage, passage])
    assert min(scores[:2]) >= 0.3 > scores[2]


def test_words_differ_by_their_middle():
    words = find_words(["beginning-a-ending12 beginning-b-ending12", "beginning-a-ending12"],
                       quality_model.VISIBLE, lower=False)
    rows = words.hashed(16)
    assert rows[0] == rows[2] != rows[1]


def test_quality_of_new_texts_and_odd_rows(spark):
    def broken(seed):
        return " | ".join(prose(seed, 100).split())

    texts = [broken(k) if k % 4 == 0 else prose(k, 100) for k in range(240)]
    labels = np.array([k % 4 != 0 for k in range(240)], float)
    machine = quality_model.train(texts, np.array([len(t) for t in texts], float), labels)
    scores = machine.score([broken(900), prose(901, 100)], np.array([np.nan, 600.0]))
    assert scores[0] < 0.3 <= scores[1]
    odd = quality_model.add_scores(odd_documents(spark), machine).collect()
    assert len(odd) == 9 and all(0 <= r["score"] <= 1 for r in odd)


def test_pairs_are_summed_as_if_one_by_one():
    texts, recorded = ["a b c", "d"], np.array([5.0, 1.0])
    machine = quality_model.train(texts * 5, np.tile(recorded, 5), np.tile([1.0, 0.0], 5), steps=5)
    batch = quality_model.Batch.of(texts, recorded)
    for d, logit in enumerate(machine.sums(batch)[0]):
        words = batch.rows[batch.first[d]:batch.first[d + 1]]
        features = [(r, 1 / len(words)) for r in words] + [(r, 1.0) for r in batch.structure[d]]
        expected = machine.bias + sum(machine.table[r, 0] * v for r, v in features)
        expected += sum(machine.table[a, 1:] @ machine.table[b, 1:] * u * v
                        for k, (a, u) in enumerate(features) for b, v in features[:k])
        assert logit == pytest.approx(expected, rel=1e-4)


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.com/en/1", "https://www.example.com/en/", "http://example.com", "http://x.net/fr/?a=1",
            "http://notcom/x", "http://u.org/de/9#t", None, "no scheme", "http://example.com/fr/2", "http://net/es/"]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, host int")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[k]["rule"] for k in range(10)] == [
        "example.com/en/", "www.example.com/en/", None, "net/fr/", None, None, None, None, "com/", "net/es/"]
    assert [got[k]["verdict"] for k in (0, 1, 3, 8, 9)] == ["block", "allow", "block", "allow", "block"]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.com", "/en/1")
    assert (got[6]["host"], got[6]["path"], got[7]["host"]) == ("", "", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


# Made up: texts that hold control strings of this and other templates.
CONTROL_TEXTS = ["<|end|>", "a <|user|> b", "<\\|end|>", "<|>", "</s>[INST] ok [/INST]", "[\\INST]", "|\\>", "\\", "",
                 "line\nline", None]


def test_conversations_come_back_exactly(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(CONTROL_TEXTS)]
    rows += [(2, None, None, "x"), (2, 0, "|>", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    output = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    back = {r["conv_id"]: r for r in output.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained_text(F.col("segments")).alias("loss")).collect()}
    assert [(t["role"], t["text"]) for t in back[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[:-2]]
    assert back[1]["loss"] == "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert [tuple(t) for t in back[2]["turns"]] == [("", "x"), ("|>", "y")]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_attachments_become_numbered_placeholders(spark):
    part = "named_struct('type',{!r},'text',{},'ref',{!r},'width',28,'height',30,'seconds',1.5D,'pages',2)"
    parts = ", ".join([part.format("text", "'see '", ""), part.format("image", "null", "i.png"),
                       part.format("video", "null", "v"), part.format("audio", "null", "a.wav"),
                       part.format("document", "null", "d.pdf")])
    messages = spark.sql(f"select 1L conv_id, 0L turn, 'user' role, array({parts}) parts")
    row = chat.format_conversations(messages).first()
    assert row["formatted"] == "<|user|>see <|image:2|><|audio:3|><|document:4|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "i.png", 6, 2), ("audio", "a.wav", 38, 3), ("document", "d.pdf", 512, 4)]
    assert "".join(s["text"] for s in row["segments"]) == row["formatted"]


@pytest.mark.parametrize("n", [1, 2, 5, 64, 65, 1000])
def test_permutation_reaches_every_slot_once(n):
    slots = token_shards.permute(np.arange(n), n, key=3)
    assert sorted(slots) == list(range(n))
    assert np.array_equal(token_shards.permute(slots, n, key=3, back=True), np.arange(n))


def test_shards_hold_every_token_in_the_permuted_order(spark):
    ranks = token_shards.default_ranks()
    encoder = token_shards.encoding(ranks)
    texts = [None, "", "two  spaces\n and a\tbreak ", " lead", "it's 12,5% café  \U0001f600", *[prose(k, 60) for k in range(40)]]
    docs = documents(spark, texts).repartition(3)
    shards = token_shards.write_order(docs, ranks, sequence_tokens=64, shard_sequences=8).toPandas()
    shards = shards.sort_values("shard")
    width = 64 * token_shards.TOKEN.itemsize
    assert all(len(p) == n * width for p, n in zip(shards.payload, shards.n_sequences))
    assert list(shards.first_slot) == [8 * k for k in range(len(shards))]
    order = np.frombuffer(b"".join(shards.payload), token_shards.TOKEN).reshape(-1, 64)
    stream = order[token_shards.permute(np.arange(len(order)), len(order), 42)].ravel()
    parts = np.split(stream, np.flatnonzero(stream == len(ranks)) + 1)[:len(texts)]
    assert sorted(encoder.decode(p[:-1].tolist()) for p in parts) == sorted(t or "" for t in texts)
    whole = sorted([*encoder.encode_ordinary(t or ""), len(ranks)] for t in texts)
    assert sorted(p.tolist() for p in parts) == whole
    assert set().union(*shards.doc_ids) == set(range(len(texts)))
    assert token_shards.write_order(docs.limit(0), ranks).count() == 0


def test_hash_share_keeps_its_share_at_any_size(spark):
    hashes = spark.range(20_000).select(F.xxhash64("id").alias("h"))
    assert abs(hashes.filter(hash_share(F.col("h"), 0.25)).count() - 5000) < 300
    assert hashes.filter(hash_share(F.col("h"), 1.0)).count() == 20_000
    # One in ten billion: the lowest hashes are still in, the next ones are not.
    ends = spark.createDataFrame([(-2**63,), (-2**63 + 2**29,), (-2**63 + 2**32,), (2**63 - 1,)], "h long")
    assert ends.filter(hash_share(F.col("h"), 1e-10)).count() == 2
