"""Quality rules for documents, run as a short-circuit cascade.

A rule measures texts and rejects those beyond a limit. Rules run one after the other, each
only over the texts that all earlier rules let pass. Their order comes from a sample: the
rule that rejects most texts per second goes first. The order changes the work, never which
documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm import words

#: Documents measured to order the rules.
SAMPLE_ROWS = 2000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8


def per_text(offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_count(texts: pa.Array) -> np.ndarray:
    """Words per text."""
    offsets, data = words.flat_text(texts)
    inside = words.PLAIN[data] != words.SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    return per_text(offsets, begins)


def word_characters(texts: pa.Array) -> np.ndarray:
    """Code points that belong to words."""
    offsets, data = words.flat_text(texts)
    return per_text(offsets, (words.PLAIN[data] != words.SPACE) & (data & 0xC0 != 0x80))


def symbol_count(texts: pa.Array) -> np.ndarray:
    """Characters of mark-up and tables: # * $ % & | < >."""
    offsets, data = words.flat_text(texts)
    return per_text(offsets, SYMBOLS[data])


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    offsets, data = words.flat_text(texts)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1]))
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.append(starts[1:], len(data))
    total = np.concatenate([[0], np.cumsum(words.PLAIN[data] != words.SPACE)])
    filled = total[ends] > total[starts]
    # Without the line breaks all lines lie back to back.
    letters = np.concatenate([[0], np.cumsum(data != 0x0A)])
    lines = words.string_column(letters[np.append(starts, len(data))], data[data != 0x0A])
    spelling = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = (spelling * len(texts) + text)[filled]
    return np.bincount(text[filled][pd.Series(keys).duplicated().to_numpy()], minlength=len(texts))


def repeated_words(texts: pa.Array) -> np.ndarray:
    """Words in runs of eight words that occur at least twice in their text, the first run included."""
    table = words.split_words(texts)
    ids = words.window_ids(table.code, REPEAT_WINDOW)
    text = table.text[: len(ids)]
    whole = np.flatnonzero(text == table.text[len(table.text) - len(ids) :])
    again = whole[pd.Series(ids[whole] * len(texts) + text[whole]).duplicated(keep=False).to_numpy()]
    depth = np.zeros(len(table.text) + 1, np.int64)
    np.add.at(depth, again, 1)
    np.add.at(depth, again + REPEAT_WINDOW, -1)
    return np.bincount(table.text[np.cumsum(depth[:-1]) > 0], minlength=len(texts))


def capital_percent(texts: pa.Array) -> np.ndarray:
    """Capitals per hundred letters A-Z and a-z."""
    offsets, data = words.flat_text(texts)
    capitals = per_text(offsets, (data >= 0x41) & (data <= 0x5A))
    return 100 * capitals / np.maximum(1, capitals + per_text(offsets, (data >= 0x61) & (data <= 0x7A)))


def symbol_percent(texts: pa.Array) -> np.ndarray:
    """Mark-up characters per hundred words."""
    return 100 * symbol_count(texts) / np.maximum(1, word_count(texts))


def repeated_line_percent(texts: pa.Array) -> np.ndarray:
    """Repeated lines per hundred lines with a break."""
    offsets, data = words.flat_text(texts)
    return 100 * repeated_lines(texts) / (1 + per_text(offsets, data == 0x0A))


def repeated_word_percent(texts: pa.Array) -> np.ndarray:
    """Words in repeated runs per hundred words."""
    return 100 * repeated_words(texts) / np.maximum(1, word_count(texts))


def mean_word_length(texts: pa.Array) -> np.ndarray:
    """Code points per word."""
    return word_characters(texts) / np.maximum(1, word_count(texts))


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose measure is below `least` or above `most`."""

    name: str
    measure: Callable[[pa.Array], np.ndarray]
    least: float = -np.inf
    most: float = np.inf

    def rejects(self, texts: pa.Array) -> np.ndarray:
        value = self.measure(texts)
        return (value < self.least) | (value > self.most)


#: Bare minimum for any text.
BASE_RULES = (Rule("few_words", word_count, least=20), Rule("repeated_words", repeated_word_percent, most=30))
RULES = BASE_RULES + (
    Rule("symbols", symbol_percent, most=20),
    Rule("capitals", capital_percent, most=60),
    Rule("repeated_lines", repeated_line_percent, most=50),
    Rule("word_length", mean_word_length, least=2, most=25),
)
COUNTS = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
}


def _trial(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule.rejects(block["text"]).sum())
                yield pa.RecordBatch.from_pydict(
                    {"rule": [k], "rejected": [rejected], "seconds": [time.perf_counter() - began]}
                )

    return run


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> tuple[Rule, ...]:
    """`rules` by rejected texts per second of work on a sample of `docs`, the best first."""
    sample = docs.select(F.col(text).cast("string").alias("text")).limit(SAMPLE_ROWS)
    trial = sample.mapInArrow(_trial(rules), "rule long, rejected long, seconds double")
    gains = {r["rule"]: r["gain"] for r in trial.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gains.get(k, 0.0)))


def cascade(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """The position in `rules` of the rule that rejects each text, -1 where none does."""
    rejected_by = np.full(len(texts), -1)
    left = np.arange(len(texts))
    for k, rule in enumerate(rules):
        if not len(left):
            break
        rejects = rule.rejects(texts if len(left) == len(texts) else texts.take(pa.array(left)))
        rejected_by[left[rejects]] = k
        left = left[~rejects]
    return rejected_by


def judge_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, counts: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Judge every document: doc_id, rejected_by (name of the rule, null if none) and kept.

    With `counts`, the columns of COUNTS are measured for all documents as well. A null text
    counts as empty and fails the word minimum; repeated rows are judged alike, one by one.
    Which of several failing rules is named depends on their order.
    """
    rules = ordered_rules(docs, rules, text)
    measures = COUNTS if counts else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([r.name for r in rules] + [None], pa.string())
        for block in words.blocks(batches, "text"):
            texts = block["text"]
            found = cascade(texts, rules)
            columns = [pa.array(f(texts).astype(np.int64)) for f in measures.values()]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *columns, names.take(pa.array(found % len(names))), pa.array(found < 0)],
                ["doc_id", *measures, "rejected_by", "kept"],
            )

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = ", ".join(["doc_id long", *(f"{name} long" for name in measures), "rejected_by string", "kept boolean"])
    return docs.mapInArrow(run, schema)
