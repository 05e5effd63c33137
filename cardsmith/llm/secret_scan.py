"""Credentials in every version of every file, with a ledger of what was scanned.

Texts are known by their SHA-256 digest, so a text that many paths or many
versions hold is scanned once. The ledger keeps, for each digest, the versions of
the rules that have seen it and what they found. A later scan takes only texts or
rule versions that the ledger lacks; findings are joined back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.shared import written


@dataclass(frozen=True)
class Rule:
    """What a kind of credential looks like. ``part`` is the group that must have
    ``shortest`` characters. Change ``version`` with the rule: texts that only
    older versions have seen are then scanned again."""

    kind: str
    pattern: str
    shortest: int = 1
    part: int = 0
    version: int = 1
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, part=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("code_host", r"(?<![A-Za-z0-9_])(?:gh[oprsu]|github_pat|glpat)[_-][A-Za-z0-9_-]{20,}"),
    Rule("chat", r"(?<![A-Za-z0-9_])xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"(?<![A-Za-z0-9_-])AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s:/@]{1,100}:[^\s:/@]{3,100}@"),
)

SPANS = "array<struct<start:int,end:int,kind:string>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def blob_id(text: Column) -> Column:
    """Digest that a text is known by. A null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def unseen(blobs: DataFrame, ledger: DataFrame | None, rules: Iterable[Rule] = RULES) -> DataFrame:
    """``blob, path, todo`` for each digest in ``blobs`` (``blob, path``) that some
    rule hasn't seen in its present version: one of its paths, and those rules."""
    names = F.array(*(F.lit(r.name) for r in rules))
    one = blobs.groupBy("blob").agg(F.min("path").alias("path"))
    if ledger is None:
        return one.withColumn("todo", names)
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    todo = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
    return one.join(seen, "blob", "left").select("blob", "path", todo.alias("todo")).where(F.size("todo") > 0)


def scan_unseen(files: DataFrame, ledger: DataFrame | None = None, path_col: str = "doc_id", text_col: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """What to append to the ledger (``blob, rules, spans``) after ``files``: one row
    for each text with rules that hadn't seen it. Spans are in code points, the end
    not included. ``ledger`` is what former scans returned, or null at first.

    Rows without a path count like any other. Repeated rows are scanned once, or a
    few times if they also have the same path, and are in the ledger once.
    """
    rules = tuple(rules)
    texts = files.select(blob_id(F.col(text_col)).alias("blob"), F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Written first, so that Spark knows its size: few new texts are then found
    # without moving the old ones.
    todo = written(unseen(texts.select("blob", "path"), ledger, rules), "unseen_blobs")
    same = (F.col("t.blob") == F.col("n.blob")) & F.col("t.path").eqNullSafe(F.col("n.path"))
    chosen = texts.alias("t").join(todo.alias("n"), same).select("t.blob", "n.todo", "t.text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {r.name: (r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules}
        for batch in batches:
            found = []
            for text, names in zip(batch.column(2), batch.column(1).to_pylist()):
                text, spans = text.as_py(), []
                for rule, pattern in map(known.__getitem__, names):
                    for m in pattern.finditer(text):
                        if m.end(rule.part) - m.start(rule.part) >= rule.shortest:
                            spans.append({"start": m.start(), "end": m.end(), "kind": rule.kind})
                found.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, _SPANS)], ["blob", "rules", "spans"])

    return chosen.mapInArrow(scan, LEDGER).dropDuplicates(["blob"])


def findings(files: DataFrame, ledger: DataFrame, path_col: str = "doc_id", text_col: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """``path_col, blob, spans`` for each row of ``files``: what the present versions
    of the rules found in its text, by start and then in the order of the rules."""
    rules = tuple(rules)
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    hits = ledger.where(F.size("spans") > 0).select("blob", "rules", F.explode("spans").alias("s"))
    # An older version's findings go when a newer one has looked.
    present = F.array(*(F.lit(r.name) for r in rules))
    version = F.element_at(F.filter("rules", lambda r: F.startswith(r, F.concat("s.kind", F.lit("@")))), 1)
    hits = hits.where(F.array_contains(present, version)).select("blob", F.struct("s.start", order[F.col("s.kind")].alias("nth"), "s.end", "s.kind").alias("s"))
    per_blob = hits.groupBy("blob").agg(F.array_sort(F.collect_set("s")).alias("s"))
    rows = files.select(F.col(path_col), blob_id(F.col(text_col)).alias("blob"))
    spans = F.transform(F.coalesce("s", F.array().cast("array<struct<start:int,nth:int,end:int,kind:string>>")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.join(per_blob, "blob", "left").select(F.col(path_col), "blob", spans.alias("spans"))
