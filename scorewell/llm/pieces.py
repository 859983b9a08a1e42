"""SentencePiece encoding and decoding of whole texts.

The pieces of a model file form an Aho-Corasick automaton. One pass over a text follows the
automaton; at every position its output links give all pieces that end there, and each of
them may become the best last piece of the text up to that position:

- in unigram models, if it gives the highest sum of scores;
- in merge (BPE) models, if it follows the last piece before it without the merge order ever
  joining parts of the two. Exactly one piece passes, the one that merging would end with.

So ids equal those of the reference encoder for either kind. Characters that no piece covers
become UTF-8 byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from scorewell.llm import words

SPACE_MARK = "▁"
#: Distinct segments that a task remembers.
REMEMBERED = 400_000
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
MERGES = 2


class _Segments(dict):
    """Ids by segment, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, segment: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[segment] = self.encode(segment)
        return ids


class _Neighbours(dict):
    """Whether two pieces can stand side by side in a merged text, worked out when first asked for."""

    def __init__(self, merge_order):
        super().__init__()
        self.merge_order = merge_order

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        kept = self[pair] = self.merge_order.stay_apart(*pair)
        return kept


class MergeOrder:
    """The order in which a merge model joins pieces, and the last merge that makes each piece."""

    def __init__(self, scores: dict[str, float]):
        self.rank = {piece: -score for piece, score in scores.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.rank, key=lambda p: (self.rank[p], len(p))):
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                if self.reachable(left) and self.reachable(right) and self.stay_apart(left, right, self.rank[piece]):
                    self.halves[piece] = left, right
                    break

    def reachable(self, piece: str) -> bool:
        """Whether merging the piece's own characters gives the piece."""
        return piece in self.halves or len(piece) == 1 and piece in self.rank

    def stay_apart(self, left: str, right: str, until: float = float("inf")) -> bool:
        """Whether no merge before rank `until` joins the end of one piece with the start of the next.

        Walks back in time from the whole pieces: the later of the two last merges is undone,
        and each pair of parts that met at the border is looked up.
        """
        left_until = right_until = until
        while True:
            joined = self.rank.get(left + right)
            if joined is not None and joined < left_until and (joined < right_until or joined == right_until < until):
                return False
            left_made = self.rank[left] if left in self.halves else -1.0
            right_made = self.rank[right] if right in self.halves else -1.0
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_until, left = left_made, self.halves[left][1]
            else:
                right_until, right = right_made, self.halves[right][0]


class PieceModel:
    """Pieces, scores and byte pieces of a model file with identity normalisation and byte fallback."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        normalizer = model.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces:
            raise ValueError("only models that keep texts as they are can be decoded exactly")
        self.prefix = normalizer.add_dummy_prefix
        self.pieces = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces")
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.ids = {piece: i for i, piece in enumerate(self.pieces)}
        self.merges = MergeOrder(self.scores) if model.trainer_spec.model_type == MERGES else None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "segments", "parts", "neighbours")}

    @cached_property
    def automaton(self):
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            if self.merges is None or self.merges.reachable(piece):
                automaton.add_word(piece, (len(piece), piece, score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def neighbours(self) -> _Neighbours:
        return _Neighbours(self.merges)

    @cached_property
    def segments(self) -> _Segments:
        return _Segments(self.best_pieces)

    @cached_property
    def parts(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before a space that follows other characters, and at line breaks."""
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|\n", piece) for piece in self.scores):
            return re.compile(r"(?s).+")
        return re.compile(f"\n|{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+")

    def best_pieces(self, text: str) -> list[int]:
        """Ids of the best segmentation of one segment."""
        last = self.last_merged(text) if self.merges else self.last_scored(text)
        if last[-1] is None:  # some character has no piece
            runs = [(known, "".join(run)) for known, run in groupby(text, self.scores.__contains__)]
            return [i for known, run in runs for i in (self.best_pieces(run) if known else map(self.bytes.get, run.encode()))]
        ids, end = [], len(text)
        while end:
            ids.append(self.ids[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def last_scored(self, text: str) -> list[str | None]:
        """The last piece of the highest-scoring segmentation up to each position."""
        best, last = [0.0] + [-float("inf")] * len(text), [None] * (len(text) + 1)
        for end, (length, piece, gain) in self.automaton.iter(text):
            score = best[end + 1 - length] + gain
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, piece
        return last

    def last_merged(self, text: str) -> list[str | None]:
        """The last piece that merging leaves of the text up to each position."""
        last, neighbours = [None] * (len(text) + 1), self.neighbours
        for end, (length, piece, _) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if end == length or before is not None and neighbours[before, piece]:
                    last[end] = piece
        return last

    def encode(self, text: str) -> list[int]:
        """Ids of a text. A space mark that the text itself contains is kept apart as bytes."""
        if not text:
            return []
        own = [self.bytes[b] for b in SPACE_MARK.encode()]
        ids: list[int] = []
        for k, part in enumerate(text.split(SPACE_MARK)):
            if k:
                ids += own
            part = part.replace(" ", SPACE_MARK)
            if not k and self.prefix:
                part = SPACE_MARK + part
            ids.extend(chain.from_iterable(map(self.segments.__getitem__, self.parts.findall(part))))
        return ids


def _tables(model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of what each piece stands for in a decoded text."""
    spelled = [p.replace(SPACE_MARK, " ").encode() for p in model.pieces]
    for value, i in model.bytes.items():
        spelled[i] = bytes([value])
    return np.concatenate([[0], np.cumsum([len(s) for s in spelled])]), np.frombuffer(b"".join(spelled), np.uint8)


def decoded(ids: np.ndarray, offsets: np.ndarray, model: PieceModel) -> pa.Array:
    """The texts of a block: `ids` lie back to back, cut at `offsets`."""
    starts, data = _tables(model)
    length = np.diff(starts)[ids]
    ends = np.cumsum(length)
    source = np.repeat(starts[ids] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
    out = data[source]
    cuts = np.concatenate([[0], ends])[offsets]
    if model.prefix:
        first = cuts[:-1][cuts[:-1] < cuts[1:]]
        out = np.delete(out, first)
        cuts = cuts - np.searchsorted(first, cuts)
    return words.string_column(cuts, out).cast(pa.string())


def encode_texts(
    docs: DataFrame, model: bytes, check: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Piece ids of every whole text: doc_id, pieces (array<int>). Null and empty texts have no pieces.

    With `check`, every text is decoded again and `exact` tells whether it came back unchanged.
    """
    known = PieceModel(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            texts = pc.fill_null(block["text"], "")
            ids = [known.encode(t) for t in texts.to_pylist()]
            cuts = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            flat = np.fromiter(chain.from_iterable(ids), np.int32, cuts[-1])
            columns = {"doc_id": block["doc_id"], "pieces": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat))}
            if check:
                columns["exact"] = pc.equal(decoded(flat, cuts, known), texts)
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, pieces array<int>" + ", exact boolean" * check)


def decode_pieces(encoded: DataFrame, model: bytes, doc_id: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The text of every row of piece ids: doc_id, text. Null counts as no pieces, which is the empty text."""
    known = PieceModel(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["pieces"]
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], decoded(lists.flatten().to_numpy(), offsets, known)], ["doc_id", "text"]
            )

    rows = encoded.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(pieces).alias("pieces"))
    return rows.mapInArrow(run, "doc_id long, text string")
