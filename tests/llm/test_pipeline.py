"""The corpus pipeline, stage by stage, on a small made-up corpus."""

import random

import corpus_pipeline
from cardsmith.llm.shared import written

WORDS = [a + b + c for a in "bdfgklmnprstvz" for b in "aeiou" for c in ("n", "r", "st", "l", "")]


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    first, passage, item, unnamed = prose(80), prose(70), prose(14), prose(50)
    own = [prose(40) for _ in range(4)]
    texts = {
        0: first, 1: f"{own[0]}\n{passage}", 2: f"{own[1]}\n{passage}\n{own[2]}", 3: first, 4: f"{own[3]} {item}", 5: None, 6: "",
    }
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(None, unnamed, None, None, None)] * 2
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = sorted((r.doc_id is None, r.doc_id or 0) for r in docs.collect())
        assert name == "packing" or docs.columns == before
        if name == "repeated passages":
            kept = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    ids = lambda *given: [(False, i) for i in given] + [(True, 0)] * 2
    # Without toxic labels nothing is toxic.
    assert left["toxicity"] == ids(*range(7))
    # The smallest id of equal texts stays; a null text equals an empty one. Documents
    # without an id can't be told apart, and stay.
    assert left["near duplicates"] == ids(0, 1, 2, 4, 5)
    assert left["repeated passages"] == left["near duplicates"]
    assert kept[1][0] == texts[1]
    assert kept[2] == (f"{own[1]}\n{own[2]}", len(own[1]) + len(own[2]) + 1)
    assert left["benchmark"] == ids(0, 1, 2, 5)
    # One piece each, as none is longer than a sequence.
    assert left["packing"] == left["benchmark"]


def test_empty_corpus(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int", "benchmark": "item_id string, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
