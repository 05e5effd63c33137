"""Tokens of two tokenizers that stand for the same bytes of a text.

Both tokenizers tell where in the text each token lies, but not below a character:
tokens that share one have the same span, or an empty one. Spans are therefore
coarse cuts, and between them the bytes that the tokens decode to find the ends.
Where both tokenizers end a token, the text is cut into groups; tokens of a group
that overlap are linked.

Neither tokenizer joins a word to the space behind it. Texts are cut there, and
each task aligns every piece it meets once. How many documents hold a link is
counted over all of them, and looked up for a block of documents at a time: only
the links of a block travel, not those of every document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.shared import written

# Different links of the documents that are looked up together, about.
BLOCK_LINKS = 1 << 20
# Characters of the pieces whose alignment a task keeps at hand.
KEPT_CHARACTERS = 6_000_000

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it
    is printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


_PIECE = attrgetter("id", "begin", "end")


class Vocabulary:
    """The bytes of each token, and its id as text with each mark that can follow."""

    def __init__(self, tokens: list[bytes], last: str):
        self.bytes = np.array(tokens, object)
        self.size = np.array([len(t) for t in tokens])
        self.within, self.last = (np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in (",", last))

    def ends(self, data: bytes, ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray | None:
        """End of each token in ``data``; null if the tokens don't spell it. Spans are
        exact unless they are empty or the next token shares their last character;
        from the last exact one on, the bytes of the tokens count."""
        if b"".join(self.bytes[ids]) != data:
            return None
        exact = end > start
        exact[:-1] &= start[1:] >= end[:-1]
        upto = np.cumsum(self.size[ids])
        last = np.maximum.accumulate(np.where(exact, np.arange(len(ids)), -1))
        return np.where(last < 0, upto, end[last] + upto - upto[last])


def byte_offsets(text: str) -> np.ndarray:
    """Byte at which each character begins, and the number of all."""
    code = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF).astype(np.int64))])


class _Pieces(dict):
    """Alignment of each piece of text met so far; null where tokens don't spell it.

    It is the number of tokens of the first side, the ids of each group as
    ``a1,a2|b1;a3|b2,b3;``, and ``a << 32 | b`` of each link as 64-bit numbers."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.characters = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces), 0
        self.a.encode_special_tokens = True
        letters = byte_letters()
        names = sorted(self.a.get_vocab(with_added_tokens=False).items(), key=lambda x: x[1])
        tokens = [b""] * (names[-1][1] + 1)
        for name, i in names:
            tokens[i] = bytes(letters[c] for c in name if c in letters)
        self.a_vocabulary = Vocabulary(tokens, "|")
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_vocabulary = Vocabulary([bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], ";")
        # Where a word ends before spaces. A vocabulary that joins words is not cut.
        self.joins = any(re.search("[^▁]▁", n) for n in names)
        self.cut = re.compile("(?!)" if self.joins else r"(?<=\S)(?= +\S)")

    def split(self, text: str) -> list[str]:
        return self.cut.split(" " + text)

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self]
        self.characters += sum(map(len, new))
        if self.characters > KEPT_CHARACTERS:
            self.clear()
            new = list(pieces)
            self.characters = sum(map(len, new))
        # Spaces at an end would run into those of the next piece.
        alone = [[p] for p in new if self.joins or p[-1].isspace()]
        joined = new if not alone else [p for p in new if not (self.joins or p[-1].isspace())]
        self.align([joined[i : i + 128] for i in range(0, len(joined), 128)] + alone)

    def align(self, parts: list[list[str]]) -> None:
        texts = ["".join(p) for p in parts]
        # The second tokenizer puts the first space there by itself.
        both = zip(self.a.encode_batch(texts, add_special_tokens=False), self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1))
        for part, text, (a, b) in zip(parts, texts, both):
            data, at = text.encode(), byte_offsets(text)
            a_ids, a_span = np.array(a.ids), at[np.fromiter(chain.from_iterable(a.offsets), np.int64)]
            b_ids, b_start, b_end = np.fromiter(chain.from_iterable(map(_PIECE, b.pieces)), np.int64).reshape(-1, 3).T
            a_ends = self.a_vocabulary.ends(data, a_ids, a_span[::2], a_span[1::2])
            b_ends = self.b_vocabulary.ends(data, b_ids, b_start + 1, b_end + 1)
            if a_ends is not None and b_ends is not None:
                self.update(zip(part, self.linked(at[list(accumulate(map(len, part)))], a_ids, a_ends, b_ids, b_ends)))
            elif len(part) > 1:
                self.align([[p] for p in part])
            else:
                self[part[0]] = None

    def linked(self, bounds: np.ndarray, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[int, str, bytes]]:
        """Groups and links of each piece, from the tokens of all."""
        # Between two neighbouring ends, one token of each side overlaps the other.
        ends = np.union1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, ends)] << 32 | b_ids[np.searchsorted(b_ends, ends)]
        shared = np.intersect1d(a_ends, b_ends)
        names = np.concatenate([
            np.where(np.isin(a_ends, shared), self.a_vocabulary.last[a_ids], self.a_vocabulary.within[a_ids]),
            np.where(np.isin(b_ends, shared), self.b_vocabulary.last[b_ids], self.b_vocabulary.within[b_ids]),
        ])
        group = np.concatenate([np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)])
        names = names[np.argsort(group, kind="stable")].tolist()
        links, n_a = links.tobytes(), np.searchsorted(a_ends, bounds, "right")
        cuts = (n_a + np.searchsorted(b_ends, bounds, "right")).tolist()
        at = (8 * np.searchsorted(ends, bounds, "right")).tolist()
        groups = ("".join(names[x:y]) for x, y in zip([0, *cuts], cuts))
        return zip(np.diff(n_a, prepend=0).tolist(), groups, (links[x:y] for x, y in zip([0, *at], at)))


def token_links(documents: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each document the numbers of its tokens, groups and links, the digest of
    its groups, its different ``links`` with how often it has each (``times``), and
    the ``block`` of documents it is in."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known, block, size = _Pieces(byte_level, pieces), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [known.split(t) if t else [] for t in part.column(1).to_pylist()]
                known.learn(set().union(*texts))
                counts, links, times, blocks = [], [], [], []
                for text in texts:
                    own = [known[p] for p in text]
                    if not own or None in own:
                        counts.append((0, 0, 0, 0, ""))
                        links.append(None)
                        times.append(None)
                    else:
                        n_a, groups, linked = zip(*own)
                        n_a, groups, linked = sum(n_a), "".join(groups), np.frombuffer(b"".join(linked), np.int64)
                        n_groups = groups.count(";")
                        # Each link begins a token of one side or, with a group, of both.
                        counts.append((n_a, len(linked) + n_groups - n_a, n_groups, len(linked), hashlib.sha256(groups[:-1].encode()).hexdigest()))
                        linked, n = np.unique(linked, return_counts=True)
                        links.append(linked)
                        times.append(n.astype(np.int32))
                        size += len(linked)
                    blocks.append(block)
                    if size > BLOCK_LINKS:
                        block, size = block + 1, 0
                columns = [pa.array(c, t) for c, t in zip(zip(*counts), [pa.int64()] * 4 + [pa.string()])]
                columns += [pa.array(links, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32())), pa.array(blocks, pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times", "block"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, f"id {rows.schema['id'].dataType.simpleString()}, {COUNTS}, links array<long>, times array<int>, block long")


def _summed(documents: pa.Table, counted: pa.Table) -> pa.Table:
    """Documents of a block with the counts of their links."""
    counted = counted.sort_by("link")
    link, n, best = (counted[c].to_numpy() for c in ("link", "n_documents", "best"))
    n_best, total = [], []
    for links, times in zip(documents["links"], documents["times"]):
        if not links.is_valid:
            n_best.append(0)
            total.append(0)
            continue
        at, times = np.searchsorted(link, links.values.to_numpy()), times.values.to_numpy()
        n_best.append(int(times[best[at]].sum()))
        total.append(int((n[at] * times).sum()))
    out = documents.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables. The first has a row per document: ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``groups_sha256`` (digest of the ids by group),
    ``n_best`` (links that are the commonest of their first token) and
    ``count_sum`` (sum over its links of the documents that have them). The second
    is the mapping of the vocabularies: ``a_id, b_id, n_documents, best``.

    ``byte_level`` is the path of a byte-level ``tokenizers`` file and ``pieces``
    that of a ``sentencepiece`` model; all executors must reach both. Texts that are
    null or empty, and those that the tokens don't spell byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows count as documents of their own.
    """
    rows = written(token_links(documents, byte_level, pieces, id_col, text_col), "token_links")
    per_block = written(rows.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n")), "block_links")
    counts = per_block.groupBy("link").agg(F.sum("n").alias("n_documents")).withColumn("a_id", F.shiftright("link", 32).cast("int"))
    top = counts.groupBy("a_id").agg(F.max("n_documents").alias("top"))
    counts = written(counts.join(top, "a_id").select("link", "a_id", "n_documents", (F.col("n_documents") == F.col("top")).alias("best")), "link_counts")
    counted = per_block.select("block", "link").join(counts, "link").select("block", "link", "n_documents", "best")
    kind = rows.schema["id"].dataType.simpleString()
    summed = rows.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_summed, f"id {kind}, {COUNTS}, n_best long, count_sum long")
    mapping = counts.select("a_id", F.col("link").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "n_documents", "best")
    return summed.withColumnRenamed("id", id_col), mapping
