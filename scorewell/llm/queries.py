"""Ready-made jobs over the corpus tables; each takes (spark, folder) and reads `<folder>/<table>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import session
from scorewell.llm import (
    decontamination,
    importance,
    lexical_search,
    licences,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
    token_files,
    toxicity,
    url_filter,
    web_archive,
)

PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), counts=True)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *quality.COUNTS, failed.alias("base_failed"), "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per strong pattern, all spans, and a digest of the strong ones."""
    spans = secret_scan.find_secrets(_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.STRONG))

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id",
        *(count(kind) for kind in secret_scan.STRONG),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the first of each group is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    # So many labels fit every executor, and the documents need no shuffle.
    model = toxicity.fit_toxicity(docs.join(F.broadcast(labels.limit(toxicity.LABELLED_ROWS)), "doc_id"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = _table(spark, folder, "documents")
    return pieces.encode_texts(docs, piece_model(), check=True).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with their scores and overlaps."""
    items = decontamination.question_and_answer(_table(spark, folder, "benchmark"))
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), items)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: payload size and digest, and which response a copy revisits."""
    target = session.new_work_dir(spark, "archives")
    packages = web_archive.write_packages(_table(spark, folder, "pages"), target)
    return web_archive.read_packages(packages, target).drop("url", "payload")


#: Parts of the web that the page corpus takes or leaves out.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may enter the corpus, by URL rules or else by the standing of its host."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, with the likeness of the statement to its template."""
    return licences.find_licences(_table(spark, folder, "documents"))


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to flat files, and tell from these where each document lies."""
    target = session.new_work_dir(spark, "tokens")
    index = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_text(), target)
    return token_files.token_digests(index, target)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those that look like the benchmark being likelier."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
