"""Token ids in training order, as fixed-stride binary shards.

Documents are tokenized once and laid end to end, each closed by an end token;
the stream is cut into sequences of equal length.  A keyed Feistel permutation
gives every sequence its slot in the training order without a table or a sort:
it permutes a power of four, and a slot beyond the last sequence is permuted
again until it falls inside (cycle-walking).  Range partitions then assemble
shards of consecutive slots.  Every sequence takes the same number of bytes, so
training reads shards one after the other and resumes at any slot.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.sources.staging import stage_table

# Splits a text into the pieces that byte-pair ranks are applied to.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 512
ROUNDS = 4
TOKEN = np.dtype("<u2")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks from a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``tokens`` (little-endian 16-bit ids), ``part`` and ``start``.

    ``start`` counts the tokens before the document in its input partition
    ``part``.  A null text has only its end token.
    """
    end = np.array([len(ranks)], TOKEN).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, start = encoding(ranks), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                tokens = [array("H", encoder.encode_ordinary(t or "")).tobytes() + end
                          for t in rows["text"]]
                sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // TOKEN.itemsize
                before = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "tokens": tokens, "part": part,
                                    "start": before, "n_tokens": sizes})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {ids}, tokens binary, part int, start long, n_tokens long")


def _keys(key: int) -> np.ndarray:
    return np.random.default_rng(key).integers(1, 2**63, ROUNDS, np.uint64)


def _half_bits(n: int) -> np.uint64:
    return np.uint64(max(1, -(-(n - 1).bit_length() // 2)))


def _scramble(half: np.ndarray, key: np.uint64, bits: np.uint64) -> np.ndarray:
    mixed = (half + key) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)) & ((np.uint64(1) << bits) - np.uint64(1))


def permute(index: np.ndarray, n: int, key: int, back: bool = False) -> np.ndarray:
    """The slot in ``0..n-1`` of each sequence index, or with ``back`` the index
    of each slot.  One ``key`` gives one order."""
    bits, keys = _half_bits(n), _keys(key)
    low = (np.uint64(1) << bits) - np.uint64(1)

    def once(value: np.ndarray) -> np.ndarray:
        left, right = value >> bits, value & low
        for k in (keys[::-1] if back else keys):
            if back:
                left, right = right ^ _scramble(left, k, bits), left
            else:
                left, right = right, left ^ _scramble(right, k, bits)
        return left << bits | right

    out = once(np.asarray(index, np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def write_order(docs: DataFrame, ranks: dict[bytes, int], key: int = 42,
                sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
                ) -> DataFrame:
    """Shards of token ids in training order, ordered by ``shard``.

    Returns ``shard``, ``first_slot``, ``n_sequences``, ``payload`` (the
    sequences of consecutive slots, each of ``sequence_tokens`` 16-bit ids) and
    ``doc_ids`` (documents with tokens inside).  The last sequence of the stream
    is filled up with end tokens.  An empty table gives no shards.
    """
    if len(ranks) >= 2 ** (8 * TOKEN.itemsize):
        raise ValueError("the vocabulary does not fit 16-bit token ids")
    tokens = stage_table(tokenize(docs, ranks), "tokens")
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0))
                           .alias("_offset"))
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    n = -(-total // sequence_tokens)

    @F.pandas_udf("long")
    def slot(sequence: pd.Series) -> pd.Series:
        return pd.Series(permute(sequence.to_numpy(), n, key))

    begin = F.col("_offset") + F.col("start")
    first = F.floor(begin / sequence_tokens)
    last = F.floor((begin + F.col("n_tokens") - 1) / sequence_tokens)
    opens = F.col("_sequence") * sequence_tokens
    width = TOKEN.itemsize
    # One row per input partition, two numbers each: a list the driver holds anyway.
    pieces = (tokens.join(F.broadcast(offsets), "part").withColumn("_begin", begin)
              .withColumn("_sequence", F.explode(F.sequence(first, last)))
              .withColumn("_from", F.greatest(opens, F.col("_begin")))
              .withColumn("_to", F.least(opens + sequence_tokens, F.col("_begin") + F.col("n_tokens")))
              .select("doc_id", slot("_sequence").alias("slot"),
                      (F.col("_from") - opens).cast("int").alias("at"),
                      F.substring("tokens", ((F.col("_from") - F.col("_begin")) * width + 1)
                                  .cast("int"), ((F.col("_to") - F.col("_from")) * width)
                                  .cast("int")).alias("piece"))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences)))

    def assemble(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        first_slot = shard * shard_sequences
        held = min(shard_sequences, n - first_slot)
        payload = np.full(held * sequence_tokens, len(ranks), TOKEN)
        at = (rows["slot"] - first_slot) * sequence_tokens + rows["at"]
        for start, piece in zip(at, rows["piece"], strict=True):
            payload[start:start + len(piece) // width] = np.frombuffer(piece, TOKEN)
        return pd.DataFrame({"shard": [shard], "first_slot": [first_slot], "n_sequences": [held],
                             "payload": [payload.tobytes()],
                             "doc_ids": [sorted(rows["doc_id"].dropna().unique().tolist())]})

    ids = docs.schema["doc_id"].dataType.simpleString()
    # A partition takes a range of consecutive shards; the slots are known, so
    # Spark need not sample them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, -(-n // shard_sequences))
    ranged = pieces.withColumn("_range", F.floor(F.col("shard") * parts / shards).cast("int"))
    return ranged.repartitionById(parts, "_range").groupBy("_range", "shard").applyInPandas(
        assemble, "shard long, first_slot long, n_sequences long, payload binary, "
                  f"doc_ids array<{ids}>")


def default_ranks() -> dict[bytes, int]:
    """The ranks in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
