"""Token files against the tokenizer itself, and the exact way back to the texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorewell.llm import queries, token_files

# Made up for the test: markup of a special token, and texts that are odd in some way.
TEXTS = {
    9: "The cat sat.",
    2: None,
    5: "",
    7: "naïve café 猫 <|endoftext|> done",
    3: "word " * 30_000,
    -4: "a\nb\t c",
}


@pytest.fixture(scope="module")
def encoder():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    found.encode_special_tokens = True
    return found


def written(spark, rows, folder, schema="doc_id long, text string, file string"):
    docs = spark.createDataFrame([(*row, "extra") for row in rows], schema).repartition(3)
    return token_files.write_token_files(docs, queries.tokenizer_text(), folder)


def test_files_hold_every_document_in_order(spark, workdir, encoder):
    index = written(spark, TEXTS.items(), workdir)
    rows = [row.asDict() for row in index.orderBy("part").collect()]
    found = [(i, start, ids.tolist()) for row in rows for i, start, ids in token_files.read_documents(workdir, row)]
    assert [i for i, _, _ in found] == sorted(TEXTS)
    place = 0
    for doc_id, start, ids in found:
        own = encoder.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids
        assert (start, ids) == (place, own + [token_files.END_ID])
        assert encoder.decode(ids[:-1], skip_special_tokens=False) == (TEXTS[doc_id] or "")
        place += len(ids)
    # The files alone, in the order of their bases, are the whole corpus.
    flat = np.concatenate([np.fromfile(f"{workdir}/{row['file']}.bin", "<u2") for row in rows])
    assert flat.tolist() == [i for _, _, ids in found for i in ids]

    digests = {r["doc_id"]: tuple(r)[1:] for r in token_files.token_digests(index, workdir).collect()}
    assert digests == {i: (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, start, ids in found}


def test_repeated_and_missing_ids(spark, workdir):
    index = written(spark, [(1, "b"), (1, "a"), (None, "c"), (1, "a")], workdir)
    rows = token_files.token_digests(index, workdir).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 1, 1]
    assert rows[1]["ids_crc32"] == rows[2]["ids_crc32"] != rows[3]["ids_crc32"]


def test_empty_table(spark, workdir):
    index = written(spark, [], workdir)
    assert index.count() == 0 and token_files.token_digests(index, workdir).count() == 0


def test_ids_take_as_few_bytes_as_the_vocabulary_allows():
    assert [token_files.id_type(n).itemsize for n in (100, 1 << 16, (1 << 16) + 1)] == [2, 2, 4]


@pytest.mark.parametrize("remembered", [0, 1 << 20])
def test_encoding_by_pieces_changes_nothing(encoder, monkeypatch, remembered):
    """Made-up texts of parts that touch in every possible way, with all kinds of white space."""
    monkeypatch.setattr(token_files, "REMEMBERED_CHARACTERS", remembered)
    draw = random.Random(4)
    parts = ["word", "It", "'s", "'", "s", "n't", "é", "été", "猫", "12", "3", ".", "--", "(", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\u0085", "\x1c", "\x7f", "\U0001f600", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(4000)]
    assert token_files.splits_after_letters(queries.tokenizer_text())
    ours = token_files.RememberingEncoder(queries.tokenizer_text(), True)
    for k in range(0, len(texts), 500):
        block = texts[k : k + 500]
        expected = [encoding.ids for encoding in encoder.encode_batch(block, add_special_tokens=False)]
        length, ids = ours.encode(pa.array(block))
        assert length.tolist() == list(map(len, expected)) and ids.tolist() == [i for own in expected for i in own]


def test_other_tokenizers_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    assert not token_files.splits_after_letters(text)
    ours = token_files.RememberingEncoder(text, False)
    length, ids = ours.encode(pa.array(["A cat, a cat", None, "a"]))
    assert ids.tolist() == [i for t in ("A cat, a cat", "", "a") for i in Tokenizer.from_str(text).encode(t, add_special_tokens=False).ids]
    assert length.sum() == len(ids) and length[1] == 0
