"""Token ids of all documents as flat binary files, in ascending order of document id.

A file `<name>.bin` holds nothing but unsigned little-endian integers, as narrow as the vocabulary
allows, so a trainer can map it into memory and cut sequences anywhere. `<name>.idx` holds two
64-bit numbers per document: its id and the place after its last token. The table `index` lists
the files with their bases, the number of tokens in all files before them: a document's place in
the whole corpus is its place in the file plus the base.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.llm import words

#: Text encoded at once.
BLOCK_BYTES = 1 << 20
#: Pieces of text whose ids a task remembers, in characters; beyond that it starts anew.
REMEMBERED_CHARACTERS = 8 << 20
LETTER, SIGN, BLANK, OTHER = range(4)
#: Kind of each byte: ASCII letter, other printable ASCII, space, anything else.
PIECE_KINDS = np.full(256, OTHER, np.uint8)
PIECE_KINDS[0x21:0x7F] = [LETTER if chr(b).isalpha() else SIGN for b in range(0x21, 0x7F)]
PIECE_KINDS[0x20] = BLANK
END_ID = 0
#: Stands for a missing document id in index files.
NO_ID = np.iinfo(np.int64).min
ENTRY = np.dtype([("doc_id", "<i8"), ("end", "<i8")])


def id_type(vocabulary: int) -> np.dtype:
    """The narrowest unsigned type that holds all ids of a vocabulary."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def splits_after_letters(tokenizer: str) -> bool:
    """Whether a tokenizer always ends a token where letters end or white space begins, as byte-level ones do."""
    parts = json.loads(tokenizer)
    before = parts.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return plain and parts.get("normalizer") is None


def pieces_of_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Cut texts where an ASCII letter or sign is followed by a space, or a letter by any other ASCII sign.

    Returns the number of pieces per text, and the pieces. A tokenizer that `splits_after_letters`
    has no token across a cut, and begins anew there.
    """
    offsets, data = words.flat_text(texts)
    kind = PIECE_KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((kind[1:] == BLANK) & (kind[:-1] <= SIGN)) | ((kind[:-1] == LETTER) & (kind[1:] == SIGN)) if len(data) else False
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    counts = np.diff(np.searchsorted(starts, offsets))
    return counts, words.string_column(np.append(starts, len(data)), data)


def starts_anew(piece: str) -> bool:
    """Whether a piece starts a new token after another such piece, so that many can be encoded as one text."""
    return piece[0] == " " and not piece[-1].isspace() and not piece[1].isspace()


class RememberingEncoder:
    """Encodes texts piece by piece, and every distinct piece only once for as long as it is remembered.

    Without `in_pieces`, which needs a tokenizer that `splits_after_letters`, whole texts are the pieces.
    """

    def __init__(self, tokenizer: str, in_pieces: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.in_pieces = in_pieces
        # A byte-level token spells each of its bytes as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        # The ids of piece k are ids[ends[k] : ends[k + 1]].
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def token_ids(self, texts: list[str]) -> list[list[int]]:
        return [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces, those that start anew as one text, which is much faster."""
        joined, others = [], []
        for piece in pieces:
            (joined if self.in_pieces and piece and starts_anew(piece) else others).append(piece)
        text = "".join(joined)
        ids = np.array(self.token_ids([text])[0], np.int64)
        piece_ends = np.cumsum([len(piece.encode()) for piece in joined], dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), piece_ends) + 1
        single = self.token_ids(others)
        more = len(ids) + np.cumsum([len(found) for found in single], dtype=np.int64)
        self.known.update(zip(joined + others, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends, self.ends[-1] + more])
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(single), np.int64)]).astype(np.uint32)
        self.characters += sum(map(len, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per text, and the ids of all texts back to back."""
        counts, pieces = pieces_of_texts(texts) if self.in_pieces else (np.ones(len(texts), np.int64), pc.fill_null(texts, ""))
        distinct = pieces.dictionary_encode()
        spelled = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        self.learn([piece for piece in spelled if piece not in self.known])
        known = np.fromiter(map(self.known.__getitem__, spelled), np.int64, len(spelled))
        place = known[distinct.indices.to_numpy()]
        start, length = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.cumsum(length) - length
        ids = self.ids[np.repeat(start - before, length) + np.arange(length.sum())]
        total = np.concatenate([[0], np.cumsum(length)])
        return np.diff(total[np.concatenate([[0], np.cumsum(counts)])]), ids


def _write(folder: str, tokenizer: str, end_id: int):
    in_pieces = splits_after_letters(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = RememberingEncoder(tokenizer, in_pieces)
        width = id_type(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        # A repeated task writes under a new name; only the names of finished tasks are returned.
        name, end, entries = uuid.uuid4().hex, 0, []
        with store.open_output_stream(f"{root}/{name}.bin") as file:
            for block in words.blocks(batches, "text", BLOCK_BYTES):
                length, ids = encoder.encode(block["text"])
                ends = np.cumsum(length)
                entry = np.empty(len(length), ENTRY)
                entry["doc_id"] = block["doc_id"].fill_null(int(NO_ID)).to_numpy()
                entry["end"] = end + ends + np.arange(1, len(length) + 1)
                end = int(entry["end"][-1])
                entries.append(entry)
                file.write(np.insert(ids.astype(width), ends, end_id).tobytes())
        if entries:
            with store.open_output_stream(f"{root}/{name}.idx") as file:
                for entry in entries:
                    file.write(entry.tobytes())
            row = {"part": TaskContext.get().partitionId(), "file": name, "id_bytes": width.itemsize, "documents": sum(map(len, entries)), "tokens": end}
            yield pa.RecordBatch.from_pylist([row])

    return run


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, add `end_id`, and write all ids to `folder`, which all executors must reach.

    `tokenizer` is the JSON text of a tokenizer file. A null text counts as empty and has the end id
    alone. Repeated ids stay, ordered by text; documents without an id come first. Other columns
    are ignored, and an empty table gives no files. Returns the index: part (order of the files),
    file, id_bytes, documents, tokens and base.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "part long, file string, id_bytes long, documents long, tokens long"
    written = ordered.mapInArrow(_write(folder, tokenizer, end_id), schema)
    written.write.mode("overwrite").parquet(f"{folder}/files")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{folder}/files").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    index.write.mode("overwrite").parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def mapped(store: fs.FileSystem, path: str, kind: np.dtype) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file system is local, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.readall(), kind)


def read_documents(folder: str, row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Id, place in the corpus and token ids of every document of one file of the index."""
    store, root = fs.FileSystem.from_uri(folder)
    ids = mapped(store, f"{root}/{row['file']}.bin", np.dtype(f"<u{row['id_bytes']}"))
    start = 0
    for doc_id, end in mapped(store, f"{root}/{row['file']}.idx", ENTRY).tolist():
        yield None if doc_id == NO_ID else doc_id, row["base"] + start, ids[start:end]
        start = end


def token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Per document, as read from the files: doc_id, start, n_tokens and ids_crc32 (of the ids as 32-bit integers)."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))) for doc_id, start, ids in read_documents(folder, row)]
                columns = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    files = index.select("file", "id_bytes", "base").repartition(max(1, index.count()))
    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
