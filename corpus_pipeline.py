"""The corpus pipeline: from raw documents to the piece ids a language model trains on.

STAGES lists its steps in order. Each takes (spark, docs, folder) and returns a DataFrame that
is written as Parquet and read again before the next step; all but the last keep the columns
of the documents. `run` applies them to `<folder>/documents.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import session
from scorewell.llm import decontamination, near_duplicates, pieces, quality, queries, secret_scan


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a quality rule rejects.

    Every row is judged by its own text, with or without an id and also where an id repeats. Null and
    empty texts are rejected; copies stay.
    """
    # A verdict depends on the text alone; the id is in the key to spread copies of one text.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    kept = quality.judge_quality(docs.select(key.alias("doc_id"), "text")).where("kept").select("doc_id").distinct()
    return docs.join(kept, key == kept["doc_id"], "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Rows that repeat an id count as one document, of which one row stays. Rows without an id belong to
    no group and all stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    firsts = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return firsts.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark; those without an id or text stay."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = decontamination.benchmark_matches(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and measure their length anew; every row stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as piece ids, one row per document; a null text has none."""
    return pieces.encode_texts(docs, queries.piece_model())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
