"""Small tables for the training-data operators."""

import pytest

# Made-up texts with the odd cases that every operator must take.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "Two words",
    "é ñ ß 漢字 \U0001f600",
    "same text twice here",
    "same text twice here",
    "long " * 30_000,
    "x" * 100_000,
]


@pytest.fixture
def documents(spark):
    """Builds documents from texts; ids count from 0. The table also has columns
    named like an operator's own."""

    def build(texts, start=0):
        rows = [(i, t, "en", "web", None, "kept as it is", 7) for i, t in enumerate(texts, start)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string, score int")

    return build


@pytest.fixture
def odd(documents, spark):
    """Odd texts, a null id, and rows that are there twice."""
    rows = documents(ODD_TEXTS)
    extra = spark.createDataFrame([(None, "no id", None, None, None, None, None)] * 2, rows.schema)
    return rows.unionByName(extra)
