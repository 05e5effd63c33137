"""Toxicity scores from subword embeddings.

A word is the mean of the embeddings of its character n-grams, a window of
words is the mean of its words, and a linear softmax over two classes reads the
window. A text's odds are the sum of its windows' odds, so one abusive passage is
enough in texts of usual length. Of longer texts, each window counts for less in
proportion: some of their many windows look abusive by chance, and would make them
toxic by their length. Embeddings and softmax are trained together in numpy.
Misspelt or inflected forms share n-grams with the forms seen in training, so they
share their vectors.

Training takes at most ``PER_CLASS`` labelled texts of each class (those with
the smallest hash of their id). Everything after the embedding sum is linear, so
a trained model is one number for each n-gram bucket, and scoring is a sum.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts of each class that a model is fitted on, at most.
PER_CLASS = 2500
# Score from which a text counts as toxic.
THRESHOLD = 0.7

BUCKETS = 1 << 17
DIM = 4
WINDOW = 4
GRAMS = (3, 4, 5)
# N-grams of fewer labelled texts are not learned.
LEAST_TEXTS = 4
MOST_TEXTS = 0.25
# Passes over the labelled texts, and updates, at least.
EPOCHS = 5
UPDATES = 60
BATCH = 128
RATE = 25.0
# Size of the first steps, against later ones.
START = 0.1
# Words whose scores a task keeps at hand.
KEPT_WORDS = 400_000

# Longer words, as in scripts without spaces, are read in pieces of PIECE characters
# that overlap by an n-gram.
LONGEST = 60
PIECE = 12

EDGE = re.compile(r"^[\W_]+|[\W_]+$")


def _bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "surrogatepass")) % BUCKETS


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text, long ones in pieces."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    out = []
    for w in words:
        if len(w) > LONGEST and len(w := EDGE.sub("", w)) > LONGEST:
            step = PIECE - max(GRAMS)
            out += [w[i : i + PIECE] for i in range(0, len(w) - max(GRAMS), step)]
        else:
            out.append(w)
    return out


def grams_of(word: str) -> list[str]:
    """The whole word and its character n-grams."""
    w = f"<{EDGE.sub('', word)}>"
    return [w, *[w[i : i + n] for n in GRAMS for i in range(len(w) - n + 1)]]


def _known_grams(texts: list[list[str]]) -> dict[str, np.ndarray]:
    """Buckets of each word, without those found in under ``LEAST_TEXTS`` texts,
    which could only be learned by heart, and those in over ``MOST_TEXTS`` of
    the texts, which tell nothing."""
    grams = {w: np.array([_bucket(g) for g in grams_of(w)], np.int32) for w in set().union(*texts)}
    found = np.zeros(BUCKETS, int)
    for words in texts:
        found[np.concatenate([grams[w] for w in set(words)])] += 1
    learned = (found >= LEAST_TEXTS) & (found <= MOST_TEXTS * len(texts))
    return {w: np.where(learned[g], g, BUCKETS).astype(np.int32) for w, g in grams.items()}


class _Batch:
    """Index arrays of one mini-batch: n-grams -> words -> windows -> texts.
    Bucket ``BUCKETS`` stands for n-grams that are not learned."""

    def __init__(self, texts: list[list[str]], labels: np.ndarray, grams: dict[str, np.ndarray]):
        ids: dict[str, int] = {}
        uses, windows, window_text = [], [], []
        for t, words in enumerate(texts):
            for at in range(0, len(words), WINDOW):
                windows.append(len(uses))
                window_text.append(t)
                uses.extend(ids.setdefault(w, len(ids)) for w in words[at : at + WINDOW])
        own = [grams[w] for w in ids]
        size = np.array([len(g) for g in own])
        flat, word = np.concatenate(own), np.repeat(np.arange(len(own), dtype=np.int32), size)
        real = flat < BUCKETS
        self.rows, gram = np.unique(flat[real], return_inverse=True)
        # Each pair is an n-gram of a word, with its share of the word's mean.
        self.gram, self.word = gram.astype(np.int32), word[real]
        self.share = (1 / size[self.word]).astype(np.float32)
        self.n_words = len(own)
        self.uses, self.window_at = np.array(uses, np.int32), np.array(windows)
        self.window_n = np.diff(np.append(windows, len(uses))).astype(np.float32)
        self.use_window = np.repeat(np.arange(len(windows), dtype=np.int32), np.diff(np.append(windows, len(uses))))
        self.window_text = np.array(window_text)
        self.text_at = np.flatnonzero(np.diff(self.window_text, prepend=-1))
        self.text_n = np.diff(np.append(self.text_at, len(windows)))
        self.labels = labels


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` for each index."""
    return np.stack([np.bincount(index, values[:, k], size) for k in range(values.shape[1])], 1).astype(np.float32)


def fit(texts: list[str], labels: list[int], seed: int = 7) -> np.ndarray | None:
    """The model: a weight for each n-gram bucket, then the number of windows of a
    text of usual length (the median), then the bias. None unless both classes have
    a text with words."""
    rows = [(w, int(y)) for t, y in zip(texts, labels) if y is not None and (w := words_of(t))]
    if len({y for _, y in rows}) < 2:
        return None
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    grams = _known_grams([w for w, _ in rows])
    batches = [
        _Batch([w for w, _ in part], np.array([y for _, y in part], float), grams)
        for part in (rows[i : i + BATCH] for i in range(0, len(rows), BATCH))
    ]
    toxic = sum(y for _, y in rows) / len(rows)
    del rows, grams
    table = np.zeros((BUCKETS, DIM), np.float32)
    softmax = rng.normal(0, 0.5, (DIM, 2)).astype(np.float32)
    bias = np.array([2.0, -2.0], np.float32)
    usual = np.median(np.concatenate([b.text_n for b in batches]))
    seen = None
    for _ in range(max(EPOCHS, -(-UPDATES // len(batches)))):
        for b in batches:
            words = _sums(b.word, table[b.rows][b.gram] * b.share[:, None], b.n_words)
            windows = np.add.reduceat(words[b.uses], b.window_at) / b.window_n[:, None]
            logits = windows @ softmax + bias
            odds = logits[:, 1] - logits[:, 0]
            most = np.maximum.reduceat(odds, b.text_at)
            text = np.searchsorted(b.text_at, np.arange(len(odds)), side="right") - 1
            share = np.exp(odds - most[text])
            total = np.add.reduceat(share, b.text_at)
            score = 1 / (1 + np.exp(-np.clip(most + np.log(total / np.maximum(b.text_n / usual, 1)), -30, 30)))
            weight = np.where(b.labels == 1, 0.5 / toxic, 0.5 / (1 - toxic)) / len(score)
            up = ((score - b.labels) * weight)[text] * share / total[text]
            d_logits = np.stack([-up, up], 1).astype(np.float32)
            d_windows = (d_logits @ softmax.T) / b.window_n[:, None]
            d_words = _sums(b.uses, d_windows[b.use_window], b.n_words)
            d_rows = _sums(b.gram, d_words[b.word] * b.share[:, None], len(b.rows))
            if seen is None:
                seen = np.full(table.shape, (START * np.abs(d_rows).max()) ** 2, np.float32)
            seen[b.rows] += d_rows**2
            table[b.rows] -= RATE * d_rows / np.sqrt(seen[b.rows])
            softmax -= 0.02 * np.clip(windows.T @ d_logits, -1, 1)
            bias -= 0.3 * d_logits.sum(0)
    return np.append(table @ (softmax[:, 1] - softmax[:, 0]), [usual, bias[1] - bias[0]]).astype(np.float32)


class _GramScores(dict):
    """Weight of each n-gram met so far."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def __missing__(self, gram: str) -> float:
        score = self[gram] = float(self.model[_bucket(gram)])
        return score


class _WordScores(dict):
    """Score of each word met so far. It forgets them all when there are too many."""

    def __init__(self, model: np.ndarray):
        self.model, self.grams = model, _GramScores(model)

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(self.grams) >= KEPT_WORDS:
            self.grams.clear()
        grams = grams_of(word)
        score = self[word] = sum(map(self.grams.__getitem__, grams)) / len(grams)
        return score


def score_text(text: str | None, known: _WordScores) -> float:
    """Probability that the text is toxic. A text without words has that of an
    unremarkable window."""
    bias = float(known.model[-1])
    words = words_of(text)
    if not words:
        return 1 / (1 + np.exp(-bias))
    scores = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
    at = np.arange(0, len(words), WINDOW)
    odds = np.add.reduceat(scores, at) / np.diff(np.append(at, len(words))) + bias
    most = odds.max()
    total = np.exp(odds - most).sum() / max(len(odds) / float(known.model[-2]), 1)
    return float(1 / (1 + np.exp(-np.clip(most + np.log(total), -30, 30))))


def fit_on(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = PER_CLASS) -> np.ndarray | None:
    """Fit a model on labelled documents. ``labels`` holds the ids that may be
    learned from; ids or labels that are null are left out."""
    chosen = None
    for value in (0, 1):
        part = (
            labels.where((F.col(label_col) == value) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.lit(value).alias("label"))
            .orderBy(F.xxhash64("id"), "id")
            .limit(per_class)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")  # at most 2 * per_class ids
        .toPandas()
        .sort_values(["id", "text"])
    )
    return fit(rows["text"].tolist(), rows["label"].tolist())


def toxicity(text: Column, model: np.ndarray | None, documents: DataFrame) -> Column:
    """Score column for ``text``; 0.0 everywhere when there is no model."""
    if model is None:
        return F.lit(0.0)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # BUCKETS + 2 numbers

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordScores(shared.value)
        for texts in batches:
            yield pd.Series(map(score_text, texts, repeat(known)), dtype="float64")

    return scores(text)


def score_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1, higher: likelier toxic)
    and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored. A null text counts as empty. Repeated rows are
    scored like any other row. Without labelled texts of both classes, all
    scores are 0. Other columns of either table are not used.
    """
    model = fit_on(documents, labels, id_col, text_col, label_col)
    scored = documents.select(F.col(id_col), toxicity(F.col(text_col), model, documents).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
