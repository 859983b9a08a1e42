r"""Conversations as training text, assembled column by column.

Every turn becomes

    ### role
    text</turn>

The strings "### " and "</turn>" inside a role or text get a backslash in front, a backslash
is doubled, and a line break in a role is escaped as well, so turns can always be read back.
Loss spans mark the assistant texts.

The lengths of all headers and texts of a block give the offset of every piece, and each
column is copied to its places in one preallocated buffer; no string is joined in Python.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm import words

HEADER, END = "### ", "</turn>\n"
TURN = re.compile(r"### ((?:[^\\\n]|\\.)*+)\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
FORMATTED = "conv_id long, part long, n_turns long, formatted string, loss array<struct<start: long, end: long>>"


def escaped(texts: pa.Array) -> pa.Array:
    """Texts with control strings and backslashes marked by a backslash; null becomes empty."""
    texts = pc.fill_null(texts, "")
    for plain in ("\\", HEADER, END.strip()):
        texts = pc.replace_substring(texts, plain, "\\" + plain)
    return texts


def unescaped(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in TURN.finditer(formatted)]


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Rows joined over all columns: the offsets of every piece, row by row, and the bytes."""
    sources = [words.flat_text(c) for c in columns]
    lengths = np.column_stack([np.diff(offsets) for offsets, _ in sources])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(starts[-1], np.uint8)
    for k, (offsets, data) in enumerate(sources):
        out[np.repeat(starts[:-1][k :: len(columns)] - offsets[:-1], lengths[:, k]) + np.arange(len(data))] = data
    return starts, out


def format_turns(turns: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """Format the turns of a block, sorted by conversation; `part` numbers the first conversation's piece."""
    ids = turns["conv_id"]
    known = pc.fill_null(ids, np.iinfo(np.int64).min).to_numpy()
    heads = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
    same = [pa.repeat(s, len(ids)) for s in (HEADER, "\n", END)]
    role = pc.replace_substring(escaped(turns["role"]), "\n", "\\\n")
    starts, data = assemble([same[0], role, same[1], escaped(turns["text"]), same[2]])
    letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    bounds = np.append(heads, len(ids))
    cuts = starts[bounds * 5]
    spoken = np.flatnonzero(pc.fill_null(pc.equal(turns["role"], "assistant"), False).to_numpy(zero_copy_only=False))
    origin = letters[cuts[np.searchsorted(heads, spoken, "right") - 1]]
    spans = [pa.array(letters[starts[spoken * 5 + k]] - origin) for k in (3, 4)]
    loss = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(spoken, bounds), pa.int32()), pa.StructArray.from_arrays(spans, ["start", "end"])
    )
    parts = np.zeros(len(heads), np.int64)
    parts[0] = part
    columns = [ids.take(pa.array(heads)), pa.array(parts), pa.array(np.diff(bounds)), words.string_column(cuts, data).cast(pa.string()), loss]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "n_turns", "formatted", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest, part = None, 0
    for block in words.blocks(batches, "text"):
        if rest is not None:
            block = pa.concat_batches([rest, block])
        known = pc.fill_null(block["conv_id"], np.iinfo(np.int64).min).to_numpy()
        last = int(np.flatnonzero(known != known[-1]).max(initial=-1)) + 1
        if last:
            yield format_turns(block.slice(0, last), part)
            rest, part = block.slice(last), 0
        elif len(known) > 1 and block.nbytes > words.BLOCK_BYTES:  # one conversation fills the block: give out a piece of it
            yield format_turns(block.slice(0, len(known) - 1), part)
            rest, part = block.slice(len(known) - 1), part + 1
        else:
            rest = block
    if rest is not None:
        yield format_turns(rest, part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations of a table with conv_id, turn, role and text.

    Returns conv_id, part, n_turns, formatted and loss, the spans of assistant texts in code
    points of `formatted`. A conversation is one row; only one larger than a block is given in
    several, numbered by part, which follow each other in their partition and form the whole
    when joined. Turns go by number, nulls first, ties by role and text; repeated rows are
    turns of their own. A null role or text is empty, and a null conv_id is a conversation.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_row = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if not row["part"]:
                done += [open_row] if open_row else []
                open_row = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = turns_of(row["formatted"])
            open_row[1] += len(turns)
            open_row[2].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            for span in row["loss"]:
                text = unescaped(row["formatted"][span["start"] : span["end"]])
                open_row[3] += len(text)
                open_row[4].update(text.encode())
            open_row[5] += len(row["formatted"])
        yield _closed(done, names)
    yield _closed([open_row] if open_row else [], names)


def _closed(rows: list[list], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = [[row[k].hexdigest() if k in (2, 4) else row[k] for row in rows] for k in range(6)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to compare a written corpus with its source.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line break, text, line break per
    turn), loss_chars and loss_sha256 (all text in loss spans, unescaped) and formatted_chars.
    Takes the result of `format_conversations` as it is, since parts must follow each other.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_digest, schema)
