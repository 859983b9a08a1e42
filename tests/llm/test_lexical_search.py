"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from scorewell.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return found


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with common and rare words."""
    draw = random.Random(8)
    vocabulary = [f"w{int(draw.paretovariate(0.6))}" for _ in range(400)] + ["The", "the", "ÉTÉ", "猫"]
    docs = [(k, " ".join(draw.choices(vocabulary, k=draw.randrange(1, 80)))) for k in range(900)]
    docs += [(2000, docs[3][1]), (1999, docs[3][1]), (3000, None), (3001, ""), (3002, "word " * 40_000), (3003, "?!")]
    items = [(k, " ".join(draw.choices(vocabulary, k=draw.randrange(1, 25)))) for k in range(40)]
    return docs, items + [(100, docs[3][1]), (101, None), (102, ""), (103, "unheard"), (104, "the the THE word")]


@pytest.mark.parametrize("block_bytes, queries", [(1 << 20, 10_000), (3000, 7)])
def test_equals_scoring_everything(spark, corpus, monkeypatch, block_bytes, queries):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    docs, items = corpus
    got = lexical_search.search(
        spark.createDataFrame([(*row, "extra") for row in docs], SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_search(docs, items)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "red cat", ""), (5, "red cat", ""), (None, "red cat", ""), (6, "blue dog", "")], SCHEMA)
    items = spark.createDataFrame([(1, "red"), (1, "red"), (None, "dog")], "item_id long, text string")
    rows = sorted((tuple(r)[:3] for r in lexical_search.search(docs, items).collect()), key=repr)
    assert rows == sorted([(1, 1, None), (1, 2, 5), (1, 3, 5), (None, 1, 6)], key=repr)
    assert lexical_search.search(docs.where("doc_id = 0"), items).count() == 0
    assert lexical_search.search(docs, items.where("item_id = 0")).count() == 0


def test_no_new_sums_once_the_rest_is_too_small():
    import numpy as np

    # Document 0 has the rare term, all others only the common one.
    postings = lexical_search.Postings(np.array([0, 1, 5]), np.array([0, 0, 1, 2, 3]), np.ones(5, np.int64))
    found, scores = lexical_search.best_documents([(0, 10), (1, 1)], postings, np.full(5, 100), np.array([100, 100]), 4, 1, 0)
    assert found.tolist() == [0] and scores.tolist() == [1100]
