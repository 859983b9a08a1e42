"""Ranked search: the documents that fit each of many queries best, scored by their shared terms.

Statistics over all documents come first. Then every task indexes its documents block by block and
answers all queries on each block, one term after the other. The rarest terms come first and open a
sum (accumulator) for each document they are in. Once the remaining terms together cannot lift a new
document to the k-th best partial score, no more sums are opened and those that are open get the rest of
their score, so the result is exact. The best of all blocks are merged at the end.

All scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.llm import words

#: Queries answered in one pass over the documents; more queries take more passes.
QUERIES = 10_000
#: Text indexed at once.
BLOCK_BYTES = 8 << 20
#: Stands for a missing document id inside tasks.
NO_ID = np.iinfo(np.int64).min


@dataclass
class Statistics:
    """Documents with terms, all their terms, and the number of documents with each query term."""

    documents: int
    terms: int
    frequency: np.ndarray


@dataclass
class Postings:
    """Documents of a block per term: those of term t lie between start[t] and start[t + 1]."""

    start: np.ndarray
    document: np.ndarray
    occurrences: np.ndarray


def term_postings(table: words.Words, terms: pa.Array) -> Postings:
    """Which texts of a word table have which of `terms`, and how often."""
    known = pc.fill_null(pc.index_in(table.spellings, value_set=terms), -1).to_numpy().astype(np.int64)
    term = known[table.code] if len(table.code) else np.empty(0, np.int64)
    pair, occurrences = np.unique((term * table.texts + table.text)[term >= 0], return_counts=True)
    start = np.searchsorted(pair, np.arange(len(terms) + 1) * table.texts)
    return Postings(start, pair % max(1, table.texts), occurrences)


def collect_statistics(docs: DataFrame, terms: pa.Array) -> Statistics:
    """Statistics over all texts, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more places hold the documents with terms and all their terms.
        total = np.zeros(len(terms) + 2, np.int64)
        for block in words.blocks(batches, "text", BLOCK_BYTES):
            table = words.split_words(block["text"], words.LETTERS)
            total[:-2] += np.diff(term_postings(table, terms).start)
            total[-2:] += np.count_nonzero(table.counts()), len(table.code)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return Statistics(int(total[-2]), int(total[-1]), total[:-2])


def term_weights(statistics: Statistics) -> np.ndarray:
    """Weight of each term, in thousandths: the logarithm of how rare it is."""
    n = 2 * statistics.documents + 2
    return np.array([math.floor(1000 * math.log(n / (2 * df + 1))) for df in statistics.frequency.tolist()], np.int64)


def term_gains(postings: Postings, n_terms: np.ndarray, statistics: Statistics) -> np.ndarray:
    """Gain of each posting before its term's weight: it grows with the occurrences and falls with the text's length."""
    length = 100 - 75 + 75 * n_terms * statistics.documents // max(1, statistics.terms)
    return 1_000_000_000 * postings.occurrences // (1000 * postings.occurrences + 8 * length[postings.document])


def best_documents(query: list[tuple[int, int]], postings: Postings, gains: np.ndarray, peaks: np.ndarray, texts: int, k: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of a block, with scores, among which are all that belong to the `k` best.

    `query` has terms and weights, the rarest first; `known` is a score that k earlier documents reach.
    """
    total = np.zeros(texts, np.int64)
    # What the terms from each place on can add to one document.
    left = np.cumsum([weight * int(peaks[term]) for term, weight in reversed(query)])[::-1].tolist()
    opening = True
    for (term, weight), rest in zip(query, left, strict=True):
        if not rest:
            break
        if opening and (rest < known or (rest < total.max() and rest < kth_best(total, k))):
            opening = False
        at = slice(postings.start[term], postings.start[term + 1])
        document, gain = postings.document[at], gains[at]
        if not opening:
            has_sum = total[document] > 0
            document, gain = document[has_sum], gain[has_sum]
        total[document] += weight * gain
    found = np.flatnonzero(total >= max(1, known, kth_best(total, k)))
    return found, total[found]


def kth_best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _search(terms: pa.Array, queries: list[list[tuple[int, int]]], statistics: Statistics, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for block in words.blocks(batches, "text", BLOCK_BYTES):
            table = words.split_words(block["text"], words.LETTERS)
            postings = term_postings(table, terms)
            gains = term_gains(postings, table.counts(), statistics)
            # The highest gain of each term in this block, 0 for terms that it lacks.
            peaks = np.zeros(len(terms), np.int64)
            present = np.flatnonzero(np.diff(postings.start))
            if not len(present):
                continue
            peaks[present] = np.maximum.reduceat(gains, postings.start[present])
            ids = block["doc_id"].fill_null(int(NO_ID)).to_numpy()
            for q, query in enumerate(queries):
                old_ids, old_scores = best[q]
                known = int(old_scores[-1]) if len(old_scores) >= k else 0
                found, scores = best_documents(query, postings, gains, peaks, table.texts, k, known)
                if len(found):
                    every_id, every_score = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
                    order = np.lexsort((every_id, -every_score))[:k]
                    best[q] = every_id[order], every_score[order]
        query = np.repeat(np.arange(len(best)), [len(found) for found, _ in best])
        columns = [query, *(np.concatenate([pair[part] for pair in best]) for part in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The `k` documents with the highest scores for every item: item_id, rank (from 1), doc_id and score.

    `items` has item_id and text. Terms are runs of letters, digits and characters beyond ASCII; A-Z
    count as lower case. Equal scores rank by doc_id. Documents that share no telling term with an
    item are left out, so an item without terms has no rows. A repeated item counts once, and
    repeated documents rank one by one. Null texts have no terms; other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    schema = f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    passes = math.ceil(items.count() / QUERIES)
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        found = found.unionByName(_search_once(docs, own, k, schema))
    return found


def _search_once(docs: DataFrame, items: list, k: int, schema: str) -> DataFrame:
    spark = docs.sparkSession
    table = words.split_words(pa.array([item["text"] for item in items], pa.string()), words.LETTERS)
    terms = table.spellings
    statistics = collect_statistics(docs, terms)
    weights = term_weights(statistics)
    counts = [Counter() for _ in items]
    for item, term in zip(table.text.tolist(), table.code.tolist(), strict=True):
        counts[item][term] += 1
    queries = [sorted(((t, n * int(weights[t])) for t, n in c.items()), key=lambda pair: (statistics.frequency[pair[0]], pair[0])) for c in counts]
    hits = docs.mapInArrow(_search(terms, queries, statistics, k), "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id")))
    top = hits.withColumn("rank", place).where(F.col("rank") <= k)
    item_type = schema.split(",")[0]
    ids = spark.createDataFrame([(q, item["item_id"]) for q, item in enumerate(items)], f"query long, {item_type}")
    known_id = F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id")
    return top.join(F.broadcast(ids), "query").select("item_id", "rank", known_id, "score")
