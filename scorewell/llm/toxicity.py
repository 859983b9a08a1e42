"""Toxicity scores from two Kneser-Ney character models, one per class.

Both models predict the next character of a word from the four before it. Each discounts its
own counts and backs off to one shared distribution, built from how many different contexts
of either class a shorter expression follows. So a rare inflection counts as far as its parts
are known, and what neither class has seen says nothing.

A text is as toxic as its most telling words: toxic texts are mostly ordinary prose, and a
mean over all words would drown an insult in a long text.
"""

from __future__ import annotations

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

ORDER = 5
DISCOUNT = 0.75
#: Labelled documents to learn from at most.
LABELLED_ROWS = 200_000
#: Documents used to find the cut between the classes.
CALIBRATION_ROWS = 20_000
#: The score at the cut between the classes, and how steeply scores rise there.
DECISION, SLOPE = 0.7, 4.0
#: The cut where labels of one class are missing.
USUAL_CUT = 1.2


def character_runs(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All runs of ORDER characters of each word, padded with spaces: word, run number, and the distinct runs."""
    text = " " * (ORDER - 1) + (" " * (ORDER - 1)).join(spellings.to_pylist()) + " "
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = points != words.SPACE
    after = np.concatenate([[False], letter[:-1]])
    predicted = np.flatnonzero(letter | after)
    word = np.cumsum(letter & ~after)[predicted] - 1
    runs = words.window_ids(points.astype(np.int64), ORDER)[predicted - ORDER + 1]
    run, first = pd.factorize(runs)[0], np.flatnonzero(~pd.Series(runs).duplicated().to_numpy())
    ends = predicted[first] + 1
    return word, run, pa.array([text[e - ORDER : e] for e in ends.tolist()], pa.string())


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in words.blocks(batches, "text", 16 << 20):
        table = words.split_words(block["text"], words.LETTERS)
        if not len(table.code):
            continue
        toxic = block["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)[table.text]
        word, run, names = character_runs(table.spellings)
        counts = [np.bincount(table.code[toxic == c], minlength=len(table.spellings)) for c in (0, 1)]
        sums = [pa.array(np.bincount(run, c[word], len(names)).astype(np.int64)) for c in counts]
        yield pa.RecordBatch.from_arrays([names, *sums], ["run", "ordinary", "toxic"])


def characters(runs: pa.Array) -> np.ndarray:
    """The code points of character runs, one row per run."""
    text = words.flat_text(runs)[1].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, ORDER)


def run_keys(letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash per row of code points; rows of different widths differ."""
    keys = np.full(len(letters), letters.shape[1], np.uint64)
    for column in letters.T:
        keys = words.mixed(keys + column + np.uint64(1))
    return keys


def _numbered(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row, equal where rows are equal, and the first row of each number."""
    number = pd.factorize(run_keys(letters))[0]
    return number, np.flatnonzero(~pd.Series(number).duplicated().to_numpy())


def fit_ratios(letters: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratio (toxic to ordinary) per run, and per context for runs that no class has seen: sorted keys and ratios."""
    context, first = _numbered(letters[:, :-1])
    shared = _shared_backoff(letters)
    seen, unseen = np.zeros(len(letters)), np.zeros(len(first))
    for sign, n in ((1, toxic), (-1, ordinary)):
        total, kinds = np.bincount(context, n), np.bincount(context, n > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[context]
        seen += sign * np.log(own + weight[context] * shared)
        unseen += sign * np.log(weight)
    keys = np.concatenate([run_keys(letters), run_keys(letters[first, :-1])])
    order = np.argsort(keys)
    return keys[order], np.concatenate([seen, unseen])[order]


def _shared_backoff(letters: np.ndarray) -> np.ndarray:
    """Probability of each run's last character after its shorter context, from distinct continuations."""
    if letters.shape[1] == 1 or not len(letters):
        return np.full(len(letters), 1.0 / max(1, len(letters)))
    number, first = _numbered(letters[:, 1:])
    distinct = letters[first, 1:]
    n = np.bincount(number)
    context = _numbered(distinct[:, :-1])[0]
    total = np.bincount(context, n)[context]
    weight = DISCOUNT * np.bincount(context)[context] / total
    return ((n - DISCOUNT) / total + weight * _shared_backoff(distinct))[number]


def word_evidence(spellings: pa.Array, keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio per character of each word."""
    word, run, distinct = character_runs(spellings)
    letters = characters(distinct)
    value = np.zeros(len(letters))
    for wanted in (run_keys(letters[:, :-1]), run_keys(letters)) if len(keys) else ():
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        value = np.where(keys[at] == wanted, ratios[at], value)
    return np.bincount(word, value[run], len(spellings)) / np.bincount(word, minlength=len(spellings))


@dataclass
class ToxicityModel:
    """Evidence per character run, by sorted run keys, and the evidence from which a text counts as toxic."""

    keys: np.ndarray
    ratios: np.ndarray
    cut: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Mean evidence of the two most telling words of each text; a missing word counts 0."""
        table = words.split_words(texts, words.LETTERS)
        if not len(table.code):
            return np.zeros(len(texts))
        value = word_evidence(table.spellings, self.keys, self.ratios)[table.code]
        order = np.lexsort((-value, table.text))
        text, value = table.text[order], value[order]
        count = table.counts()
        place = np.arange(len(text)) - (np.cumsum(count) - count)[text]
        return np.bincount(text[place < 2], value[place < 2], len(texts)) / 2

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-SLOPE * (self.evidence(texts) - self.cut)) * (1 / DECISION - 1))


def best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The evidence that puts most texts on their side; the middle of the widest gap among equals."""
    if not 0 < toxic.sum() < len(toxic):
        return USUAL_CUT
    order = np.argsort(evidence)
    value, label = evidence[order], toxic[order]
    right = np.cumsum(np.where(label == 0, 1, -1))[:-1] + toxic.sum()
    gap = np.diff(value)
    right[gap == 0] = -1
    k = np.lexsort((gap, right))[-1] if len(gap) else 0
    return float(value[k] + value[k + 1]) / 2


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Train on all rows labelled 0 or 1; other labels are left out.

    A quarter of the rows, picked by a hash of the text and CALIBRATION_ROWS at most, sets the
    cut; the rest is counted. The model keeps every character run, in 16 bytes each.
    """
    rows = labelled.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = session.materialize(rows.where("toxic in (0, 1)"), "labelled")
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    runs = rows.where(~held).mapInArrow(_count_runs, "run string, ordinary long, toxic long")
    counts = runs.groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    table = counts.toArrow()
    letters = np.concatenate([np.empty((0, ORDER), np.uint32), *map(characters, table["run"].chunks)])
    model = ToxicityModel(*fit_ratios(letters, table["ordinary"].to_numpy(), table["toxic"].to_numpy()), USUAL_CUT)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(block["text"])), block["toxic"]], ["evidence", "toxic"])

    sample = rows.where(held).limit(CALIBRATION_ROWS).mapInArrow(measure, "evidence double, toxic int").toArrow()
    model.cut = best_cut(sample["evidence"].to_numpy(), sample["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1: doc_id, score. Null and empty texts have no evidence and a low score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(model.scores(block["text"]))], ["doc_id", "score"])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")
