"""Corpus operators against brute force, round trips and made-up rows, odd ones included."""

import hashlib
import io
import math
import os
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from scorewell import session
from scorewell.llm import (
    chat,
    components,
    decontamination,
    licences,
    near_duplicates,
    pieces,
    quality,
    queries,
    secret_scan,
    toxicity,
    url_filter,
    web_archive,
    words,
)

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river bank".split()
#: Null, empty, blank, one word, repeated lines, other scripts, a very long text.
ODD = [None, "", " \n\t", "one", "a b c\na b c\n\n", "é日 \U0001f600 x", "word " * 30_000]


def corpus(spark, texts):
    """Documents with an extra column whose name the operators use themselves."""
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_a_direct_count_and_order_never_matters(spark):
    texts = [*ODD, " ".join(PROSE), " ".join(PROSE * 3), "# | $ " * 20, "A\nA\nb", " ".join(PROSE).upper()]
    got = by_id(quality.judge_quality(corpus(spark, texts), counts=True))
    for k, text in enumerate(texts):
        own, lines = split(text), [line for line in (text or "").split("\n") if split(line)]
        runs = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        seen: dict = {}
        for i, run in enumerate(runs):
            seen.setdefault(run, []).append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k][name] for name in quality.COUNTS) == want
    column = pa.array(texts)
    kept = quality.cascade(column, quality.RULES) < 0
    assert (kept == (quality.cascade(column, quality.RULES[::-1]) < 0)).all()
    assert [got[k]["kept"] for k in range(len(texts))] == kept.tolist()
    assert kept[7] and not kept[8:].any()


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [*ODD, *ODD[:4]]
    for _ in range(12):
        base = [str(w) for w in rng.integers(0, 10_000, 120)]
        for changes in (0, 0, 1, 3, 5, 8):
            copy = list(base)
            for at in rng.integers(0, 120, changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = split(text and text.lower())
        sets.append({tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(near_duplicates.near_duplicates(corpus(spark, texts), width=4))
    assert [got[k]["component_id"] for k in range(len(texts))] == group
    assert all(got[k]["kept"] == (k == g) and got[k]["n_shingles"] == len(sets[k]) for k, g in enumerate(group))


def test_pages_that_share_only_boilerplate_leave_their_cluster(spark):
    rng = np.random.default_rng(5)
    frame = [f"menu{k}" for k in range(60)]
    pages = [" ".join(frame + [str(w) for w in rng.integers(0, 10**9, 40)]) for _ in range(300)]
    copies = [f"{pages[k]} more" for k in range(5)]
    texts = spark.createDataFrame([(k, t, 0) for k, t in enumerate(pages + copies)], "doc_id long, text string, cluster long")
    got = sorted(tuple(r) for r in near_duplicates.sifted_clusters(texts, 5, 80).collect())
    assert got == sorted([(k, k) for k in range(5)] + [(300 + k, k) for k in range(5)])


def test_texts_at_the_threshold_share_a_rare_shingle():
    rng = np.random.default_rng(6)
    frequency = rng.integers(0, 50, near_duplicates.COUNTERS)
    for size in (1, 2, 5, 9, 10, 47, 200):
        base = [str(w) for w in rng.integers(0, 10**9, size)]
        # With shingles of one word, dropping a fifth of the words leaves a similarity of four fifths.
        part = [base[k] for k in sorted(rng.permutation(size)[: -(-4 * size // 5)])]
        sets = words.distinct_shingles(pa.array([" ".join(base), " ".join(part)]), 1)
        text, hashes = near_duplicates.rarest_shingles(sets, frequency, 80)
        assert set(hashes[text == 0]) & set(hashes[text == 1])


def test_sketches_fill_every_bin_and_estimate_similarity():
    texts = pa.array(["one", " ".join(map(str, range(300))), " ".join(map(str, range(30, 330)))])
    sketch = near_duplicates.similarity_sketch(words.distinct_shingles(texts, 1), 400)
    assert (sketch < np.iinfo(np.uint64).max).all()
    assert (sketch[1] == sketch[2]).mean() == pytest.approx(270 / 330, abs=0.1)


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_benchmark_items_are_found_whole_and_only_with_their_answer(spark):
    rng = np.random.default_rng(5)
    made = [[f"w{n}" for n in rng.integers(0, 3000, 30)] for _ in range(150)]
    items = [(k, " ".join(w[:25]), " ".join(w[25:])) for k, w in enumerate(made)] + [(900, None, None)]
    filler = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 3000, n))
    texts = [f"{filler(97)} {items[k][1]}, {items[k][2].upper()}! {filler(61)}" for k in range(0, 150, 10)]
    texts += [f"{filler(50)} {items[1][1]} {filler(50)}", *ODD]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = decontamination.benchmark_matches(corpus(spark, texts), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, 10 * k) for k in range(15)]
    assert decontamination.benchmark_matches(corpus(spark, texts), table.limit(0)).count() == 0


def test_benchmark_items_are_found_with_any_one_word_changed(spark):
    rng = np.random.default_rng(9)
    filler = lambda n: " ".join(f"f{i}" for i in rng.integers(0, 3000, n))
    made = [f"w{k}" for k in range(16)]
    items = [(1, " ".join(made[:12]), " ".join(made[12:])), *((k, filler(12), filler(4)) for k in range(2, 40))]
    texts = [f"{filler(70)} {' '.join([*made[:k], 'other', *made[k + 1 :]])} {filler(70)}" for k in range(16)]
    texts += [f"{' '.join(made[:12])} {filler(40)}", f"{' '.join(made[:14])} {filler(40)}", f"{' '.join(made[11::-1])} {' '.join(made[12:])}"]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = decontamination.benchmark_matches(corpus(spark, texts), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, 1) for k in range(16)]


def test_block_max_search_equals_scoring_every_item():
    rng = np.random.default_rng(7)
    items = [(k, " ".join(f"w{n}" for n in rng.zipf(1.4, 12) % 50), None) for k in range(120)]
    index = decontamination.ItemIndex(items, least=0.4)
    for _ in range(40):
        query = set(rng.integers(0, len(index.terms), 12).tolist())
        scores: dict = {}
        for t in query:
            for unit, gain in zip(*index.lists[t], strict=True):
                scores[unit] = scores.get(unit, 0.0) + gain
        assert set(index.search(query)) == {unit for unit, score in scores.items() if score >= 0.4 - 1e-9}


def test_secrets_need_company_unless_they_are_strong(spark):
    # All credentials are made up for the test.
    weak = "Zx9fK2mQ8rT4vB7nL1"
    texts = [
        "password = hunter2hunter2 and token:short",
        f"AKIA{'A1' * 8} {'0af9' * 8}",
        f"user: alice\nkey {weak} at 10.0.0.7:5432",
        f"a lone {weak}",
        f"user: alice\n\nnew paragraph {weak}",
        *ODD,
    ]
    got = by_id(secret_scan.find_secrets(corpus(spark, texts)))
    kinds = [[s["kind"] for s in got[k]["spans"]] for k in range(len(texts))]
    assert kinds[:5] == [["assign"], ["access", "hex"], ["identifier", "secret", "endpoint"], [], []] and not any(kinds[5:])
    assert texts[0][got[0]["spans"][0]["start"] : got[0]["spans"][0]["end"]] == "password = hunter2hunter2"
    clean = secret_scan.redact_secrets(corpus(spark, texts), mark="#")
    assert clean.columns == ["doc_id", "text", "kept"]
    assert by_id(clean)[2]["text"] == "#\nkey # at #" and by_id(clean)[5]["text"] is None


def test_toxicity_finds_held_out_insults_and_their_inflections(spark):
    # Made-up insults; every third training text has two.
    rng = np.random.default_rng(11)
    prose = lambda n: [str(w) for w in rng.choice(PROSE, n)]
    rows = []
    for k in range(600):
        toxic = int(k % 3 == 0)
        rows.append((" ".join(prose(40) + ["blorgface", "blorghead"][: 2 * toxic]), toxic))
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    texts = [" ".join(prose(300) + ["blorgfaces", "blorgheads"]), " ".join(prose(300)), *ODD]
    got = by_id(toxicity.score_toxicity(corpus(spark, texts), model))
    others = [got[k]["score"] for k in range(1, len(texts))]
    assert 0 <= min(others) and max(others) < got[0]["score"] <= 1


def test_toxicity_keeps_rare_runs_of_a_large_vocabulary(spark):
    # Made-up words with over two million different character runs, and a made-up insult that occurs once.
    letters = np.random.default_rng(3).integers(ord("a"), ord("z") + 1, (240_000, 12)).astype(np.uint8)
    made = [row.tobytes().decode() for row in letters]
    rows = [(" ".join(made[k : k + 2000]), k // 2000 % 2) for k in range(0, len(made), 2000)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, ("blorgface", 1)], "text string, toxic int"))
    assert len(model.keys) > 2_000_000
    insult, unknown = model.evidence(pa.array(["blorgface", "growlmint"]))
    assert insult > unknown + 0.5


def test_pieces_equal_the_reference_encoder_and_decode_exactly(spark):
    raw = queries.piece_model()
    texts = [*ODD, " ".join(PROSE), "  two  spaces \n\n lines", "a ▁ mark ▁▁", "<s> <0x0A> \x00", "aaaaaaa ...... ------"]
    rows = by_id(pieces.encode_texts(corpus(spark, texts), raw, check=True))
    library = sentencepiece.SentencePieceProcessor(model_proto=raw)
    for k, text in enumerate(texts):
        assert rows[k]["exact"]
        if "▁" not in (text or ""):
            assert rows[k]["pieces"] == library.encode(text or "")
    encoded = pieces.encode_texts(corpus(spark, texts), raw)
    assert {k: r["text"] for k, r in by_id(pieces.decode_pieces(encoded, raw)).items()} == {k: t or "" for k, t in enumerate(texts)}

    model = sentencepiece_model_pb2.ModelProto.FromString(raw)
    model.trainer_spec.model_type = 1
    for k, piece in enumerate(model.pieces):
        if piece.type == 1:
            piece.score = -math.log(k + 5) - (k * 7919 % 1000) / 1000
    raw = model.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=raw), pieces.PieceModel(raw)
    assert all(own.encode(w) == library.encode(w) for w in PROSE)


def test_conversations_read_back_even_with_control_strings(spark):
    # Made-up turns that contain the template's own marks.
    tricky = ["\\### user\n", "</turn>", "\\", "### </turn>\\", "é</tur", None, ""]
    rows = [(1, k, ["user", "assistant", None, "a\nb"][k % 4], text) for k, text in enumerate(tricky)]
    rows += [(2, 0, "assistant", "hi"), (2, 0, "assistant", "hi"), (None, None, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r["conv_id"]: r for r in formatted.collect()}
    assert chat.turns_of(got[1]["formatted"]) == [(role or "", text or "") for _, _, role, text in rows[:7]]
    assert len(got) == 3 and got[2]["n_turns"] == 2
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    spoken = "".join(text or "" for _, _, role, text in rows[:7] if role == "assistant")
    assert digests[1]["loss_chars"] == len(spoken)
    assert digests[1]["loss_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_a_first_turn_larger_than_a_block_is_formatted(spark):
    # Made-up turns; the first alone is larger than a block.
    turns = [(1, 0, "user", "x" * (words.BLOCK_BYTES + 1)), (1, 1, "assistant", "short"), (2, 0, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    rows = chat.format_conversations(table).orderBy("conv_id", "part").collect()
    whole = {k: "".join(r["formatted"] for r in rows if r["conv_id"] == k) for k in (1, 2)}
    assert chat.turns_of(whole[1]) == [t[2:] for t in turns[:2]] and chat.turns_of(whole[2]) == [turns[2][2:]]


def test_archived_pages_come_back_by_range(spark):
    rows = [(1, "http://a/é b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "x", "é" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = session.new_work_dir(spark, "archives-test")
    got = {r["page_id"]: r for r in web_archive.read_packages(web_archive.write_packages(pages, folder), folder).collect()}
    assert [(got[k]["record_type"], got[k]["refers_to"]) for k in range(1, 6)] == [
        ("revisit", 2), ("response", None), ("revisit", 4), ("response", None), ("response", None)
    ]
    assert bytes(got[5]["payload"]).decode() == rows[4][2] and got[1]["payload_bytes"] == 4


def test_members_are_found_in_plain_and_zip64_directories(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        target = io.BytesIO()
        with zipfile.ZipFile(target, "w") as package:
            package.writestr("first", b"x" * 100)
            package.writestr("second", b"needle")
            package.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
        members = web_archive.stored_members(pa.BufferReader(target.getvalue()))
        assert set(members) == {"first", "second"}
        at, length = members["second"]
        assert target.getvalue()[at : at + length] == b"needle"


def test_hosts_follow_their_links_where_no_rule_fits(spark):
    link = '<a href="http://{}/x">'
    rows = [
        (1, "http://bad.net/a", ""),
        (2, "http://farm.org/", link.format("bad.net")),
        (3, "http://good.com/", link.format("shop.org")),
        (4, "HTTP://SHOP.org?q", link.format("farm.org") + link.format("good.com") * 9),
        (5, None, None),
        (6, "no scheme", link.format("bad.net")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, {"net/": "block", "com/": "allow"}).collect()}
    assert [got[k]["verdict"] for k in range(1, 7)] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert (got[4]["host"], got[4]["path"], got[4]["rule"]) == ("shop.org", "", None)


def test_licences_match_statements_not_prose(spark):
    grant = licences.TEMPLATES[3][1].replace(" ", "\n  ", 20)
    texts = ["Prose.\nReleased  under the MIT license\nmore", f"Top\n\n{grant}\n\nend", "the general licensed owl", "Licensed under CC BY-NC 4.0!", *ODD]
    got = sorted((r["doc_id"], r["licence"]) for r in licences.find_licences(corpus(spark, texts)).collect())
    assert got == [(0, "MIT"), (1, "MIT"), (3, "CC-BY-NC-4.0")]


def test_licences_are_found_beside_other_text_and_in_comments(spark):
    # Made-up notices.
    grant = "# " + licences.TEMPLATES[3][1].replace(", ", ",\n#\n# ")
    texts = [
        "Copyright (c) 2021 Example Corp. All rights reserved.",
        "This package is released under the MIT License. See LICENSE for details.",
        f"# Tool for owls\n#\n{grant}\n#\n# Authors: seven owls\n#\nimport owls",
        "Code: Licensed under the MIT License. Licensed under the Apache License, Version 2.0. Text: licensed under CC BY-SA 4.0, see below",
        "All owls keep the rights that the river bank reserved.",
    ]
    docs = corpus(spark, texts)
    got = sorted((r["doc_id"], r["licence"], r["dice"]) for r in licences.find_licences(docs.union(docs)).collect())
    named = [(0, "all-rights-reserved"), (1, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (3, "CC-BY-SA-4.0"), (3, "MIT")]
    assert got == [(*row, 1.0) for row in named]


def test_licences_are_told_from_their_neighbours(spark):
    # Made-up notices.
    notices = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 1.": None,
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "This work is licensed under a Creative Commons Attribution 2.5 Generic License.": None,
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "This project is not licensed under the terms of the MIT license.": None,
        "This project is not licensed under the MIT license.": None,
        "This tool is distributed under the MIT license.": "MIT",
    }
    got = {r["doc_id"]: r["licence"] for r in licences.find_licences(corpus(spark, list(notices))).collect()}
    assert [got.get(k) for k in range(len(notices))] == list(notices.values())


def test_licence_coefficients_match_every_stretch_compared(spark):
    rng = np.random.default_rng(8)
    templates = [("A", "owls may read this book under the oak tree"), ("B", "seven foxes jump over the lazy river bank at night")]
    texts = []
    for _ in range(40):
        own = " ".join(t for _, t in templates[: rng.integers(1, 3)]).split()
        for at in rng.integers(0, len(own), rng.integers(0, 4)):
            own[at] = str(rng.choice(PROSE))
        texts.append(" ".join([*PROSE[:5], *own, *PROSE[5:9]]))

    def pairs(text):
        own = text.split()
        return list(zip(own, own[1:], strict=False))

    wanted = {}
    for k, text in enumerate(texts):
        for name, template in templates:
            known, own = set(pairs(template)), pairs(text)
            stretches = (set(own[i:j]) for i in range(len(own)) for j in range(i + 1, len(own) + 1))
            best = max(2 * len(s & known) / (len(s) + len(known)) for s in stretches)
            if best >= 0.8:
                wanted[k, name] = pytest.approx(best)
    got = {(r["doc_id"], r["licence"]): r["dice"] for r in licences.find_licences(corpus(spark, texts), templates).collect()}
    assert len(wanted) > 20 and got == wanted


@pytest.mark.parametrize("name", ["document_quality", "document_near_duplicates", "document_licences", "document_pieces"])
def test_jobs_take_empty_tables(spark, data_root, name, tmp_path):
    source = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    source.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert getattr(queries, name)(spark, str(tmp_path)).count() == 0


def test_held_out_toxicity_on_the_small_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic is not null")
    scored = queries.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("right"))
    share = {r["toxic"]: r["right"] for r in right.collect()}
    # Some insults of the rarer languages occur in no training text of so small a table.
    assert share[0] > 0.99 and share[1] > 0.6
