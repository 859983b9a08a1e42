"""Draw documents that look like a target text collection, by importance resampling.

Every run of one to three words is a feature and falls into one of BUCKETS buckets. How much
commoner a bucket is in the target than in all documents is its gain; a document's weight is the
sum of the gains of its features. Weights plus Gumbel noise, which depends on the document id
alone, rank the documents: taking the highest is a draw without replacement in proportion to
the exponent of the weights.

Inside a task, runs are interned per batch in an open-addressed table, so that each distinct run
is spelled and put into its bucket once, and every occurrence is just a slot number.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell import session
from scorewell.llm import words

BUCKETS = 10_000
LONGEST_RUN = 3
#: Gains, weights and noise are whole numbers in this unit.
UNIT = 1000
BLOCK_BYTES = 1 << 20

P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(*numbers: np.ndarray) -> np.ndarray:
    """The xxHash64 of each row of up to three 64-bit numbers, seed 0."""
    state = np.full(len(numbers[0]), P5 + np.uint64(8 * len(numbers)))
    for x in numbers:
        state = _turned(state ^ _turned(x.astype(np.uint64) * P2, 31) * P1, 27) * P1 + P4
    state = (state ^ (state >> np.uint64(33))) * P2
    state = (state ^ (state >> np.uint64(29))) * P3
    return state ^ (state >> np.uint64(32))


def interned(prefix: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot numbers of (prefix, word) pairs, equal exactly where the pairs are, and one place of each slot.

    The table is at most half full. A pair starts at the slot of its hash and moves on while
    another pair, compared in full, holds the slot.
    """
    size = 1 << max(1, (2 * len(word) - 1).bit_length())
    holder = np.full(size, -1)
    at = (xxhash64(prefix, word) & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(word))
    while len(left):
        free = left[holder[at[left]] < 0]
        holder[at[free]] = free
        held_by = holder[at[left]]
        left = left[(prefix[held_by] != prefix[left]) | (word[held_by] != word[left])]
        at[left] = (at[left] + 1) & (size - 1)
    used = holder >= 0
    return (np.cumsum(used) - 1)[at], holder[used]


def checksum_shift(length: int) -> np.ndarray:
    """What `length` more bytes do to a CRC-32, as a table by byte of the checksum (4 x 256).

    Appending text B to text A turns A's checksum by this map; B's own checksum is then XORed in. The
    map is linear, so the 32 single bits tell all of it.
    """
    zeros = bytes(length)
    bits = np.array([zlib.crc32(zeros, 1 << k) ^ zlib.crc32(zeros, 0) for k in range(32)], np.int64).reshape(4, 8)
    chosen = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(chosen * bits[:, None, :], axis=2)


def joined_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each pair of texts put together, from their own checksums and the second's length in bytes."""
    lengths, kind = np.unique(length, return_inverse=True)
    shifts = np.stack([checksum_shift(n) for n in lengths.tolist()]) if len(lengths) else np.zeros((1, 4, 256), np.int64)
    for k in range(4):
        second = second ^ shifts[kind, k, first >> 8 * k & 255]
    return second


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Words per text, and for each length of runs the text and slot of every run and the bucket of every slot."""
    table = words.split_words(texts, words.LETTERS)
    text, word = table.text, table.code
    spelled = table.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    length = np.fromiter(map(len, spelled), np.int64, len(spelled))
    single = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    spaced = joined_checksums(np.full(len(single), zlib.crc32(b" ")), single, length)
    # The slot of the run that begins at each word, and the checksum of each slot's text.
    slot_at, checks = word, single
    found = [(text, slot_at, checks % BUCKETS)]
    for width in range(2, LONGEST_RUN + 1):
        # A run is a shorter run and one more word of the same text.
        start = np.flatnonzero(text[: max(0, len(text) - width + 1)] == text[width - 1 :])
        prefix, added = slot_at[start], word[start + width - 1]
        slot, place = interned(prefix, added)
        prefix, added = prefix[place], added[place]
        checks = joined_checksums(checks[prefix], spaced[added], length[added] + 1)
        found.append((text[start], slot, checks % BUCKETS))
        slot_at = np.full(len(text), -1)
        slot_at[start] = slot
    return table.counts(), found


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for block in words.blocks(batches, "text", BLOCK_BYTES):
            for _, slot, bucket in run_buckets(block["text"])[1]:
                total += np.bincount(bucket, np.bincount(slot, minlength=len(bucket)), BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its smoothed share in the target over that in the documents, in units."""
    all_docs, all_target = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(docs.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(UNIT * math.log((t + 1) * all_docs / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_features and weight, the sum of its features' gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text", BLOCK_BYTES):
            n_words, runs = run_buckets(block["text"])
            n_features, weight = np.zeros((2, len(n_words)), np.int64)
            for of_text, slot, bucket in runs:
                n_features += np.bincount(of_text, minlength=len(n_words))
                # Whole numbers of this size stay exact in doubles.
                weight += np.bincount(of_text, gains[bucket][slot], len(n_words)).astype(np.int64)
            columns = [block["doc_id"], *(pa.array(x, pa.int64()) for x in (n_words, n_features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise of a document in units, from the hash of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("long")


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add `rank`, the place of every row in `order`, without bringing all rows into one task."""
    sorted_rows = rows.repartitionByRange(*order).withColumn("__part", F.spark_partition_id())
    sorted_rows = session.materialize(sorted_rows, "ranked")
    # One row per part, and parts follow the order.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_rows.groupBy("__part").agg(F.count("*").alias("n"))
    parts = parts.select("__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return sorted_rows.join(F.broadcast(parts), "__part").withColumn("rank", within + F.col("__before")).drop("__part", "__before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, the likelier the more they look like `target`.

    Both tables have a text column. Returns a row per document: doc_id, n_features, weight, score
    (weight and noise) and rank, null for those not drawn. A null or empty text has no features and
    is never drawn. Repeated rows count and rank one by one; a document without an id has no noise,
    no score and no rank. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    score = (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")
    scored = session.materialize(importance_weights(docs, gains, doc_id, text).select("*", score), "importance")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id")]
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    some = ranked(scored.where(able), order).select("doc_id", "n_features", "weight", "score", rank)
    others = scored.where(~able).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return some.unionByName(others)
