"""From raw documents to packed training sequences.

Each stage takes a session, the documents and the folder of the other tables. It
returns the documents that go on, with their columns; the last stage returns the
places of their pieces in training sequences. Between stages the documents are
written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.llm import decontaminate, packing, repeats, simhash, toxicity
from cardsmith.llm.queries import held_out, table, tokenizer_file
from cardsmith.llm.shared import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit_on(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model, docs) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    copies = groups.where("id != component").select(F.col("id").alias("copy_id"))
    return docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have."""
    kept = repeats.without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each piece of each document in the training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("benchmark", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
