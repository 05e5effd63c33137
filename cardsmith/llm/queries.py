"""The operators applied to whole tables.

Each job takes a session and the folder of the tables (``<folder>/<name>.parquet``)
and returns one row per document, page, conversation or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.config import run_folder
from cardsmith.llm import alignment, archives, chats, decontaminate, licenses, main_text, packing, quality, repeats, secret_scan, simhash, toxicity
from cardsmith.llm.shared import written

# Files of the tokenizers in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id) -> F.Column:
    """Documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents are, or state in a line."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents have, and where those were."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page and its length in code points."""
    return main_text.extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw a held-out label."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = toxicity.score_documents(documents, labels.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each piece of each document in sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file())


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that no longer log continues, as training texts."""
    return chats.format_chats(table(spark, folder, "conversations"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is kept."""
    return quality.apply_rules(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it is in."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each record says and
    where it lies."""
    out = f"{run_folder(spark, 'web_archives')}/files"
    archives.write_archives(table(spark, folder, "pages"), out, date="2024-01-01T00:00:00Z")
    found = archives.index_archives(spark, out)
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "file", "frame", "offset", "length",
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontaminate.find_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie in each document, and how common their links are."""
    documents = table(spark, folder, "documents")
    return alignment.align_tokenizers(documents, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES))[0]


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, by a new ledger that all documents are scanned into."""
    documents = table(spark, folder, "documents")
    found = secret_scan.findings(documents, written(secret_scan.scan_unseen(documents), "secret_ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
