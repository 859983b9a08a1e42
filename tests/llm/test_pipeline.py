"""The filtering steps of the corpus pipeline on made-up documents, odd ids and texts included."""

import numpy as np
import pytest

import corpus_pipeline
from scorewell.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def prose():
    """Invented sentences that no quality rule rejects."""
    draw = np.random.default_rng(9)
    parts = "the river and a small town of old stone houses where people have met for many years to trade with their neighbours".split()
    return [" ".join(f"{w}{draw.integers(100, 999)}" if k % 4 == 3 else w for k, w in enumerate(draw.permutation(parts * 3))) for _ in range(4)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "x") for i, t in rows], SCHEMA)


def test_quality_judges_each_row_by_its_own_text(spark, prose):
    docs = documents(spark, [(1, prose[0]), (None, prose[1]), (2, "too short"), (2, prose[2]), (None, None), (3, ""), (4, prose[0])])
    kept = corpus_pipeline.keep_good_text(spark, docs, "")
    assert kept.columns == docs.columns and {r["kept"] for r in kept.collect()} == {"x"}
    assert {r["kept"] for r in quality.judge_quality(documents(spark, enumerate(prose))).collect()} == {True}
    found = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert found == sorted([(1, prose[0]), (0, prose[1]), (2, prose[2]), (4, prose[0])])


def test_one_document_of_each_group_stays(spark, prose):
    rows = [(5, prose[0]), (3, prose[0]), (9, prose[0] + " end"), (4, prose[1]), (None, prose[1]), (None, prose[1]), (6, None), (4, prose[1])]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 3, 4, 6]


def test_steps_take_empty_tables(spark):
    docs = documents(spark, [])
    assert corpus_pipeline.keep_good_text(spark, docs, "").count() == 0
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 0
    assert corpus_pipeline.redact_secrets(spark, docs, "").count() == 0
