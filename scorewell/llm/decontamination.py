"""Benchmark items inside documents: a BM25 index of the items, searched with every passage.

Documents are cut into overlapping passages, and each passage is a query for items. Scores
are shares of the score that an item gives itself, so one threshold fits short and long
items. Common words alone reach half of it at most, for every item, so a passage needs enough
rare words of one item; a columnar count over the short lists of rare words drops nearly all
passages. The rest run block-max WAND: it moves through the posting lists in step, skips
items whose possible score is too low, and skips whole blocks by their own maxima. Items
found are then compared word by word with the document: both question and answer must be in it,
as shingles or, with few words changed, as a sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell import session
from scorewell.llm import words

#: Items in one index; larger benchmarks are searched index by index, with the same scores.
INDEX_ITEMS = 20_000
#: A passage has two strides of words, so a run of up to one stride lies whole in some passage.
STRIDE = 64
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
SHINGLE = 5


def spelled(text: str | None) -> list[str]:
    """The words of one text as the index knows them."""
    table = words.split_words(pa.array([text], pa.string()), words.LETTERS)
    return table.spellings.take(pa.array(table.code)).to_pylist()


def shingles(sequence: list[int]) -> set[tuple[int, ...]]:
    """Runs of SHINGLE words, or the whole sequence if it is shorter."""
    width = min(SHINGLE, len(sequence))
    return {tuple(sequence[k : k + width]) for k in range(len(sequence) - width + 1)} if width else set()


@dataclass
class Collection:
    """What scores need to know of all items: their units of one stride, words per unit, and units per word."""

    units: int
    mean_words: float
    frequency: dict[str, int]


def _unit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, question, answer in zip(*batch.to_pydict().values(), strict=True):
            whole = spelled(question) + spelled(answer)
            units = [whole[k : k + STRIDE] for k in range(0, len(whole), STRIDE)]
            found = Counter(word for unit in units for word in set(unit))
            # The row without a word is for the units themselves.
            rows = [(part, None, len(units), len(whole)), *((part, word, n, 0) for word, n in found.items())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "word", "units", "words"])


def collection_table(items: DataFrame) -> DataFrame:
    """Units and words of all items, in total (word null) and per word, with the parts of `items` that have it."""
    counted = items.select("part", "question", "answer").mapInArrow(_unit_words, "part long, word string, units long, words long")
    sums = counted.groupBy("word").agg(F.sum("units").alias("units"), F.sum("words").alias("words"), F.collect_set("part").alias("parts"))
    return session.materialize(sums, "benchmark-words")


def collection_for(table: DataFrame, part: int) -> Collection:
    """The figures of all items for the words of one part."""
    total = table.where("word is null").first()
    own = table.where(F.col("word").isNotNull() & F.array_contains("parts", F.lit(part).cast("long")))
    return Collection(total["units"], total["words"] / max(1, total["units"]), {r["word"]: r["units"] for r in own.collect()})


class ItemIndex:
    """Posting lists over parts of benchmark items of at most one stride of words.

    `collection` has the figures of all items if these are only some of them, so that an item scores
    the same in any index.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], least: float = LEAST_SCORE, collection: Collection | None = None):
        self.least = least
        terms: dict[str, int] = defaultdict(lambda: len(terms))
        self.items, units, self.unit_item = [], [], []
        for item_id, question, answer in items:
            parts = [[terms[w] for w in spelled(text)] for text in (question, answer)]
            whole = parts[0] + parts[1]
            for k in range(0, len(whole), STRIDE):
                units.append(Counter(whole[k : k + STRIDE]))
                self.unit_item.append(len(self.items))
            if whole:
                self.items.append((item_id, *parts))
        self.terms = pa.array(list(terms), pa.string())
        within = Counter(t for unit in units for t in unit)
        count, mean = len(units), sum(map(Counter.total, units)) / max(1, len(units))
        if collection:
            within = {t: collection.frequency[word] for word, t in terms.items()}
            count, mean = collection.units, collection.mean_words
        self.lists: list[tuple[list[int], list[float]]] = [([], []) for _ in terms]
        for u, unit in enumerate(units):
            norm = K1 * (1 - B + B * unit.total() / mean)
            gains = {t: math.log1p((count - within[t] + 0.5) / (within[t] + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in unit.items()}
            own = sum(gains.values())
            for t, gain in gains.items():
                self.lists[t][0].append(u)
                self.lists[t][1].append(gain / own)
        self.peak = np.array([max(gains) for _, gains in self.lists])
        self.block_peaks = []
        for found, gains in self.lists:
            peaks: dict[int, float] = {}
            for u, gain in zip(found, gains, strict=True):
                peaks[u // BLOCK_ITEMS] = max(gain, peaks.get(u // BLOCK_ITEMS, 0.0))
            self.block_peaks.append(peaks)

        # Terms by falling frequency are common as long as no unit gets over half of the score from them.
        self.common_share = np.zeros(len(units))
        rare = []
        for t in sorted(range(len(self.lists)), key=lambda t: -len(self.lists[t][0])):
            found, gains = map(np.array, self.lists[t])
            if (self.common_share[found] + gains <= least / 2).all():
                self.common_share[found] += gains
            else:
                rare.append(t)
        self.rare = np.zeros(len(self.lists), bool)
        self.rare[rare] = True
        self.length = np.array([len(found) for found, _ in self.lists], np.int64)
        self.units = np.array([u for found, _ in self.lists for u in found], np.int64)
        self.gains = np.array([g for _, gains in self.lists for g in gains])

    def passages(self, table: words.Words, term: np.ndarray) -> list[tuple[int, int]]:
        """Text and first word of the passages in which rare words leave some unit a chance."""
        count = table.counts()
        heads = np.cumsum(count) - count
        at = np.flatnonzero((term >= 0) & self.rare[term])
        text, term = table.text[at], term[at]
        part = (at - heads[text]) // STRIDE
        # A word belongs to the passages that start with its own stride and with the one before.
        start = np.concatenate([heads[text] + part * STRIDE, heads[text] + (part - 1) * STRIDE])
        text, term = np.tile(text, 2), np.tile(term, 2)
        inside = start >= heads[text]
        text, term, start = text[inside], term[inside], start[inside]
        fresh = ~pd.Series(start * len(self.rare) + term).duplicated().to_numpy()
        text, term, start = text[fresh], term[fresh], start[fresh]
        # One row per posting of each word.
        length = self.length[term]
        shift = np.cumsum(self.length)[term] - length - (np.cumsum(length) - length)
        posting = np.repeat(shift, length) + np.arange(length.sum())
        row, unit = np.repeat(np.arange(len(term)), length), self.units[posting]
        pair, first = np.unique(start[row] * len(self.common_share) + unit, return_index=True)
        score = np.bincount(np.searchsorted(pair, start[row] * len(self.common_share) + unit), self.gains[posting], len(pair))
        enough = row[first[score + self.common_share[unit[first]] >= self.least - 1e-9]]
        return sorted(set(zip(text[enough].tolist(), start[enough].tolist(), strict=True)))

    def search(self, terms: set[int]) -> dict[int, float]:
        """Every unit whose score for `terms` reaches the least score, by block-max WAND."""
        found, least = {}, self.least - 1e-9
        place = dict.fromkeys(terms, 0)
        while True:
            front = sorted((self.lists[t][0][k], t) for t, k in place.items() if k < len(self.lists[t][0]))
            bound, pivot = 0.0, None
            for unit, t in front:
                bound += self.peak[t]
                if bound >= least:
                    pivot = unit
                    break
            if pivot is None:
                return found
            moving = [t for unit, t in front if unit <= pivot]
            block = pivot // BLOCK_ITEMS
            if sum(self.block_peaks[t].get(block, 0.0) for t in moving) < least:
                # Nothing before the next block or the next list's first unit can reach the score.
                target = (block + 1) * BLOCK_ITEMS
                if len(moving) < len(front):
                    target = min(target, front[len(moving)][0])
            elif front[0][0] == pivot:
                score = sum(self.lists[t][1][place[t]] for t in moving)
                if score >= least:
                    found[pivot] = score
                target = pivot + 1
            else:
                target = pivot
            for t in moving:
                place[t] = bisect_left(self.lists[t][0], target, place[t])

    def overlaps(self, item: int, document: Document, least: float) -> tuple[float, float] | None:
        """Shares of the item's question and answer that a document has, or None if it lacks one; an empty part counts as found.

        A part is there if the document has `least` of its shingles, or of its words in order. One
        word of a part of three or more may always differ, also where `least` leaves no room for it.
        """
        shares = []
        for part in self.items[item][1:]:
            own = shingles(part)
            share = len(own & document.runs(min(SHINGLE, len(part)))) / len(own) if own else 1.0
            if share < least:
                room = max(int((1 - least) * len(part) + 1e-9), int(len(part) > 2))
                edits = document.edits(part, room)
                if edits > room:
                    return None
                share = max(share, 1 - edits / len(part))
            shares.append(share)
        return shares[0], shares[1]


class Document:
    """The words of one document, to look for parts of items in it."""

    def __init__(self, term: np.ndarray):
        self.term = term
        self.order = np.argsort(term, kind="stable")
        self.ordered = term[self.order]
        self.known_runs: dict[int, set[tuple[int, ...]]] = {}

    def runs(self, width: int) -> set[tuple[int, ...]]:
        if width not in self.known_runs:
            self.known_runs[width] = _runs(self.term.tolist(), width)
        return self.known_runs[width]

    def edits(self, part: list[int], most: int) -> int:
        """Fewest words to change, add or leave out so that `part` stands in the document; more than `most` if it takes more."""
        # Of any most + 1 words of the part one is unchanged, so the rarest ones lead to every place.
        low, high = (np.searchsorted(self.ordered, part, side) for side in ("left", "right"))
        rarest = np.argsort(high - low, kind="stable")[: most + 1]
        starts = np.concatenate([self.order[low[k] : high[k]] - k for k in rarest])
        starts = np.unique(starts // (most + 1)) * (most + 1) - most
        width = len(part) + 3 * most
        steps, fewest = np.arange(width + 1), most + 1
        for k in range(0, len(starts), 1024):
            at = starts[k : k + 1024, None] + steps[:-1]
            inside = (at >= 0) & (at < len(self.term))
            window = np.where(inside, self.term[np.clip(at, 0, len(self.term) - 1)], -1)
            cost = np.zeros((len(at), width + 1), np.int64)
            for word in part:
                changed = cost[:, :-1] + (window != word)
                cost += 1
                cost[:, 1:] = np.minimum(cost[:, 1:], changed)
                cost = np.minimum.accumulate(cost - steps, axis=1) + steps
            fewest = min(fewest, int(cost.min()))
        return fewest


def _runs(sequence: list[int], width: int) -> set[tuple[int, ...]]:
    return {tuple(sequence[k : k + width]) for k in range(len(sequence) - width + 1)}


def _matches(index: ItemIndex, least_overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            table = words.split_words(block["text"], words.LETTERS)
            known = pc.fill_null(pc.index_in(table.spellings, value_set=index.terms), -1).to_numpy()
            term = known[table.code].astype(np.int64)
            best: dict[tuple[int, int], float] = {}
            ends = np.cumsum(table.counts())
            for text, start in index.passages(table, term):
                passage = term[start : min(start + 2 * STRIDE, ends[text])]
                for unit, score in index.search(set(passage[passage >= 0].tolist())).items():
                    pair = text, index.unit_item[unit]
                    best[pair] = max(score, best.get(pair, 0.0))
            rows, seen = [], None
            for (text, item), score in sorted(best.items()):
                if text != seen:
                    document, seen = Document(term[ends[text] - table.counts()[text] : ends[text]]), text
                shares = index.overlaps(item, document, least_overlap)
                if shares:
                    rows.append((block["doc_id"][int(text)].as_py(), index.items[item][0], score, *shares))
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
            types = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = LEAST_SCORE,
    least_overlap: float = LEAST_OVERLAP,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, score, question_overlap, answer_overlap.

    `items` has item_id, question and answer; a null or empty part counts as found, and an item
    without words matches nothing. Words ignore punctuation and the case of A-Z. Documents
    without text have no rows; repeated rows of either table are reported one by one.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long"), "question", "answer")
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    parts = math.ceil(items.count() / INDEX_ITEMS)
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) if parts else F.lit(0))
    table = collection_table(dealt) if parts > 1 else None
    for part in range(parts):
        own = dealt.where(F.col("part") == part).drop("part")
        index = ItemIndex([tuple(row) for row in own.collect()], least_score, collection_for(table, part) if parts > 1 else None)
        if index.items:
            found = found.unionByName(docs.mapInArrow(_matches(index, least_overlap), schema))
    return found


def question_and_answer(items: DataFrame, text: str = "text") -> DataFrame:
    """Split one text per item: the last sentence is the answer, a single sentence is all question."""
    whole = F.trim(F.col(text))
    answer = F.regexp_extract(whole, r"(?s)^.*[.?!]\s+(\S.*?)$", 1)
    question = F.expr("substring(whole, 1, length(whole) - length(answer))")
    return items.select("item_id", whole.alias("whole"), answer.alias("answer")).select("item_id", question.alias("question"), "answer")
