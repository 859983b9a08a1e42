"""Importance resampling against a plain Python version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from scorewell.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    found = WORD.findall(lower(text))
    return [zlib.crc32(" ".join(found[k : k + n]).encode()) % importance.BUCKETS for n in (1, 2, 3) for k in range(len(found) - n + 1)]


def plain_resample(docs, target):
    source, wanted = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t in docs], target))
    s, t = source.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    rows = []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in own)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(own), weight, score, None])
    able = sorted((-r[3], r[0]) for r, (_, text) in zip(rows, docs) if len(WORD.findall(lower(text))) >= 20)
    rank = {doc_id: k + 1 for k, (_, doc_id) in enumerate(able[: 5 * len(able) // 100])}
    return {(*r[:4], rank.get(r[0])) for r in rows}


@pytest.fixture(scope="module")
def docs():
    """Made-up texts in a small vocabulary, so that runs repeat."""
    draw = random.Random(3)
    vocabulary = ["the", "The", "cat", "ÉTÉ", "été", "naïve", "a1", "x", "猫", "long" * 40, "B2B"]
    rows = [(k, draw.choice(["-", " ", "\n"]).join(draw.choices(vocabulary, k=draw.randrange(1, 60)))) for k in range(300)]
    return rows + [(1000, None), (1001, ""), (1002, "!?"), (1003, "word " * 50_000), (-5, "one")]


def test_equals_plain_version(spark, docs):
    target = ["The cat and the other cat", None, "x a1 naïve", "猫 猫 猫"]
    got = importance.resample(
        spark.createDataFrame([(*row, "extra") for row in docs], SCHEMA).repartition(4),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in got.collect()} == plain_resample(docs, target)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three four five " * 4
    docs = spark.createDataFrame([(7, text, "")] * 40 + [(None, text, "")], SCHEMA)
    nothing = docs.where("doc_id = 0")
    rows = importance.resample(docs, nothing).collect()
    assert len(rows) == 41 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert [(r["score"], r["rank"]) for r in rows if r["doc_id"] is None] == [(None, None)]
    assert importance.resample(nothing, docs).count() == 0


def test_hashes_and_slots():
    draw = np.random.default_rng(1)
    pairs = draw.integers(0, 40, (2, 5000))
    expected = [xxhash.xxh64(np.array(pair, "<i8").tobytes()).intdigest() for pair in pairs.T]
    assert importance.xxhash64(*pairs).tolist() == expected
    slot, place = importance.interned(*pairs)
    assert len({(s, *p) for s, p in zip(slot.tolist(), pairs.T.tolist())}) == len(place) == len(np.unique(pairs, axis=1).T)
    assert (pairs[:, place[slot]] == pairs).all()


def test_slots_survive_equal_hashes(monkeypatch):
    monkeypatch.setattr(importance, "xxhash64", lambda *x: np.full(len(x[0]), 6, np.uint64))
    slot, place = importance.interned(np.array([1, 2, 1, 3]), np.array([5, 5, 5, 1]))
    assert len(place) == 3 and slot[0] == slot[2] and len(set(slot.tolist())) == 3
