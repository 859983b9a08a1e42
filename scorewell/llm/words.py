"""Columnar word tables: the words, windows and shingles of a whole block of texts at once.

A block of texts is one Arrow column. All functions work on flat numpy arrays with one
element per word of the block, so no Python code runs per word. Words are runs of
characters between white space (space, tab, newline, vertical tab, form feed, return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SPACE = 0x20


def byte_map(lower: bool = False, punctuation_splits: bool = False) -> np.ndarray:
    """A 256-entry table that maps white space to a space and, if asked, folds A-Z or splits at ASCII punctuation."""
    table = np.arange(256, dtype=np.uint8)
    table[0x09:0x0E] = SPACE
    if punctuation_splits:
        table[[b for b in range(128) if not chr(b).isalnum()]] = SPACE
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    return table


PLAIN = byte_map()
FOLDED = byte_map(lower=True)
LETTERS = byte_map(lower=True, punctuation_splits=True)


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return bounds - bounds[0], data[bounds[0] : bounds[-1]]


def string_column(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The strings that lie back to back in `data`, cut at `offsets`."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flat_text(batch[column])[0][1:]
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of a block in reading order: `text` numbers their text, `code` their spelling in `spellings`."""

    texts: int
    text: np.ndarray
    code: np.ndarray
    spellings: pa.Array

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.bincount(self.text, minlength=self.texts)


def split_words(texts: pa.Array, table: np.ndarray = PLAIN) -> Words:
    """All words of a text column after mapping its bytes through `table`."""
    offsets, data = flat_text(texts)
    data = table[data]
    inside = data != SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    letters = np.cumsum(inside)
    cuts = np.append(letters[starts] - 1, letters[-1] if len(letters) else 0)
    encoded = string_column(cuts, data[inside]).dictionary_encode()
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(len(texts), text, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary)


def spelling_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per spelling, the same in every process."""
    return pd.util.hash_array(words.spellings.to_numpy(zero_copy_only=False), categorize=False)


def window_ids(code: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of `width` codes, equal exactly where the runs are equal."""
    ids, have = code, 1
    while have < width:
        if len(ids) <= width - have:
            return ids[:0]
        step = min(have, width - have)
        ids = pd.factorize(ids[:-step] * (int(ids.max()) + 1) + ids[step:])[0].astype(np.int64)
        have += step
    return ids


@dataclass
class Shingles:
    """Distinct shingles per text: `text` is ascending, `id` equal where shingles are, `hash` their 64-bit hash."""

    texts: int
    text: np.ndarray
    id: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        """Distinct shingles per text."""
        return np.bincount(self.text, minlength=self.texts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct_shingles(texts: pa.Array, width: int, table: np.ndarray = FOLDED) -> Shingles:
    """The set of `width`-word shingles of every text; a shorter text with words is one shingle as a whole."""
    words = split_words(texts, table)
    # A short text is filled up with a word that no text has, so that it forms one window.
    count = words.counts()
    missing = np.where((count > 0) & (count < width), width - count, 0)
    at = np.repeat(np.cumsum(count), missing)
    code = np.insert(words.code, at, len(words.spellings))
    text = np.insert(words.text, at, np.repeat(np.arange(words.texts), missing))
    ids = window_ids(code, width)
    whole = text[: len(ids)] == text[len(text) - len(ids) :]
    first = np.flatnonzero(whole)
    keys = ids[first] * words.texts + text[first]
    first = first[~pd.Series(keys).duplicated().to_numpy()]
    spelled = np.append(spelling_hashes(words), np.uint64(1))
    hashes = np.zeros(len(first), np.uint64)
    for k in range(width):
        hashes = mixed(hashes + spelled[code[first + k]] + np.uint64(k + 1))
    return Shingles(words.texts, text[first], ids[first], hashes)
