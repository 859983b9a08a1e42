"""Secrets in texts: strong patterns, and credentials whose parts lie apart.

Strong patterns are reported wherever they match. Everything weaker (a user name, a random
looking word, an address) is common in harmless text, so it counts only as a part: an access
identifier and a secret make a credential when their intervals, widened by a reach, meet
within one scope (a paragraph); an endpoint joins a credential in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm import words

#: Characters between two parts of one credential, at most.
REACH = 200
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(rf"(?<![0-9a-f])[0-9a-f]{{{MIN_HEX},}}")
IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account|client_?id|(?:access_?)?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
RANDOM_WORD = re.compile(r"(?<![\w+/=-])(?=[\w+/=-]*\d)(?=[\w+/=-]*[A-Za-z])[\w+/=-]{16,}(?![\w+/=-])", re.ASCII)
ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+.-]*://[^\s"'<>]+|\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b)""", re.ASCII)
PARAGRAPH = re.compile(r"\n\s*\n")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
STRONG = KINDS[:3]


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def strong_spans(text: str) -> list[Span]:
    """Matches of the strong patterns, leftmost first and without overlap within a kind."""
    found = []
    if ":" in text or "=" in text:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def meeting(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which intervals of each side meet one of the other; rows are (scope, start, end), sorted and apart."""
    if not len(left) or not len(right):
        return np.zeros(len(left), bool), np.zeros(len(right), bool)
    far = np.int64(max(left[:, 2].max(), right[:, 2].max()) + 2 * REACH + 1)

    def hits(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        # Scopes are laid out one after another, too far apart to meet.
        begins, ends = other[:, 0] * far + other[:, 1], other[:, 0] * far + other[:, 2]
        before = np.searchsorted(np.sort(begins), own[:, 0] * far + own[:, 2] + REACH, "right")
        past = np.searchsorted(np.sort(ends), own[:, 0] * far + own[:, 1] - REACH, "left")
        return before > past

    return hits(left, right), hits(right, left)


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak identifiers, secrets and endpoints that form a credential with parts nearby."""
    identifiers = [(m.start(), m.end(), True) for m in IDENTIFIER.finditer(text)] if ":" in text or "=" in text else []
    identifiers += [(s.start, s.end, False) for s in strong if s.kind == 1]
    if not identifiers:
        return []
    taken = [(s.start, s.end) for s in strong] + [(a, b) for a, b, _ in identifiers]
    endpoints = [(m.start(), m.end(), True) for m in ENDPOINT.finditer(text)]
    taken += [(a, b) for a, b, _ in endpoints]
    secrets = [(s.start, s.end, False) for s in strong if s.kind != 1]
    begins, ends = np.sort(np.array(taken).T)
    for m in RANDOM_WORD.finditer(text):
        if np.searchsorted(begins, m.end(), "left") == np.searchsorted(ends, m.start(), "right"):
            secrets.append((m.start(), m.end(), True))
    breaks = np.array([m.start() for m in PARAGRAPH.finditer(text)], np.int64)

    def scoped(parts: list) -> np.ndarray:
        table = np.array(parts, np.int64).reshape(-1, 3)
        return np.column_stack([np.searchsorted(breaks, table[:, 0], "right"), table])

    identifiers, secrets, endpoints = map(scoped, (identifiers, secrets, endpoints))
    with_secret, with_identifier = meeting(identifiers, secrets)
    credentials = np.concatenate([identifiers[with_secret], secrets[with_identifier]])
    with_credential, _ = meeting(endpoints, credentials)
    found = []
    for kind, rows in ((3, identifiers[with_secret]), (4, secrets[with_identifier]), (5, endpoints[with_credential])):
        found += [Span(int(start), kind, int(end)) for _, start, end, weak in rows if weak]
    return found


def secret_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind."""
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every whole text: doc_id and spans, an array of (kind, start, end).

    Positions count code points, the end is exclusive; spans go by start, then in the order
    of KINDS. A null text counts as empty. Rows are scanned one by one, repeats included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(KINDS)
        for block in words.blocks(batches, "text"):
            spans = [secret_spans(t) if t else [] for t in block["text"].to_pylist()]
            cuts = np.concatenate([[0], np.cumsum([len(s) for s in spans])])
            flat = np.array([s for found in spans for s in found], np.int64).reshape(-1, 3)
            columns = [names.take(pa.array(flat[:, 1])), pa.array(flat[:, 0]), pa.array(flat[:, 2])]
            listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))
            yield pa.RecordBatch.from_arrays([block["doc_id"], listed], ["doc_id", "spans"])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redacted(text: str, mark: str) -> str:
    """The text with every secret replaced by `mark`; spans that overlap become one."""
    out, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """`docs` with all secrets in the text column replaced; other columns and null texts stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, text):
            clean = pa.array([redacted(t, mark) if t else t for t in block[text].to_pylist()], block.schema.field(text).type)
            yield block.set_column(block.schema.get_field_index(text), text, clean)

    return docs.mapInArrow(run, docs.schema)
