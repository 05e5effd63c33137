"""Quality rules whose limits follow the corpus.

Every text gets a few measures. A base rule drops texts that are too short or
mostly repeat themselves. For the others, limits come from quantile sketches of
the measures, one per language and source: a text is dropped when a measure lies
far outside what is usual where it comes from. Sketches merge, so a source with
few texts uses those of its language, and a language with few those of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.shared import written

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
# Per cent of words in repeated windows, at most.
MOST_REPEATED = 20

# Texts that limits are taken from, at least.
LEAST_TEXTS = 200
# A limit lies this many interquartile ranges beyond the quartile, and at least
# this far from it: some measures are 0 in most texts.
REACH = 4.0
MEASURES = {
    "symbol_share": 0.05,  # symbols for each character of a word
    "repeated_lines": 0.25,  # lines that are copies of earlier ones
    "repeated_words": 0.15,  # words in repeated windows
    "word_length": 4.0,
}


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; the column holds
    hash and place of each such window, by place."""
    after = F.slice(windows, 2, F.greatest(F.size(windows) - 1, F.lit(0)))
    steps = F.zip_with(windows, after, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda s, x: s + x)


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *others: str) -> DataFrame:
    """``id``, the columns ``others``, and counts over each whole text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), *others, text.alias("text"))
    rows = rows.withColumn("pieces", F.split("text", SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "id",
        *others,
        # Each white-space character ends a piece.
        (F.length("text") - F.size("pieces") + 1).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("lines"),
        F.array_remove("pieces", "").alias("words"),
    )
    count = F.size("words")
    starts = F.when(count >= WINDOW, F.sequence(F.lit(1), count - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    rows = rows.select(
        "id", *others, "word_chars", "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count.alias("n_words"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("hashes"),
    )
    # Sorted by hash, equal windows are neighbours. Most texts have none.
    pairs = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    rows = rows.withColumn("pairs", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), pairs).otherwise(none)).drop("hashes")
    blank = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    beside = F.arrays_zip(
        F.col("pairs").alias("own"),
        F.concat(blank, "pairs").alias("before"),
        F.slice("pairs", 2, F.greatest(F.size("pairs"), F.lit(1))).alias("after"),
    )
    same = F.filter(beside, lambda z: z["own"]["h"].eqNullSafe(z["before"]["h"]) & z["own"].isNotNull() | (z["own"]["h"] == z["after"]["h"]))
    rows = rows.withColumn("places", F.array_sort(F.transform(same, lambda z: z["own"]["i"]))).drop("pairs")
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    return rows.select("id", *others, *(F.col(c).cast("long") for c in counts), _repeat_words(F.col("places")).cast("long").alias("n_repeat_words"))


def _limits(measured: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """``low_`` and ``high_`` limit of each measure for each language and source."""
    sketches = measured.where("not base_failed").groupBy(lang_col, source_col).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    sketches = written(sketches, "quality_sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_lang = sketches.groupBy(F.col(lang_col).alias("l_lang")).agg(*merged)
    every = sketches.agg(*merged)
    rows = sketches.select(F.struct("*").alias("own"), F.col(lang_col).alias("lang"))
    rows = rows.join(by_lang.select("l_lang", F.struct("n", *MEASURES).alias("wide")), F.col("lang").eqNullSafe(F.col("l_lang")))
    rows = rows.crossJoin(F.broadcast(every.select(F.struct("n", *MEASURES).alias("all"))))  # one row
    out = [F.col("own")[lang_col].alias("limit_lang"), F.col("own")[source_col].alias("limit_source")]
    for m, least in MEASURES.items():
        sketch = F.when(F.col("own.n") >= LEAST_TEXTS, F.col(f"own.{m}")).when(F.col("wide.n") >= LEAST_TEXTS, F.col(f"wide.{m}")).otherwise(F.col(f"all.{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(REACH * (high - low), F.lit(least))
        out += [(low - reach).alias(f"low_{m}"), (high + reach).alias(f"high_{m}")]
    return rows.select(out)


def apply_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its id, the counts of ``measure``, ``base_failed``
    and ``kept``.

    A null text counts as empty and fails the base rule. Null languages and
    sources are groups of their own. Repeated rows are judged alike.
    """
    rows = measure(documents.select(F.col(id_col), F.col(text_col), F.col(lang_col).alias("own_lang"), F.col(source_col).alias("own_source")), id_col, text_col, "own_lang", "own_source")
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    })
    rows = written(rows, "quality_measures")
    limits = _limits(rows, "own_lang", "own_source")
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    judged = rows.join(limits, F.col("own_lang").eqNullSafe(F.col("limit_lang")) & F.col("own_source").eqNullSafe(F.col("limit_source")), "left")
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )
