"""The secret scan and its ledger. All credentials here are made up for the tests."""

import dataclasses
import random
import re

from cardsmith.llm import secret_scan as S
from cardsmith.llm.shared import written


def plainly(text):
    """Spans of the three plain kinds, match by match."""
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(S.RULES[0].pattern, text, re.A | re.I) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def found_in(files, ledger, rules=S.RULES):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in S.findings(files, ledger, rules=rules).collect()}


def test_kinds(documents, odd):
    rng = random.Random(3)
    parts = ["password", "API_KEY", "secret", "toKen", "token", "ſecret", "'", '"', " ", "  ", "=", ":", "AKIA", "AKIAABCDEFGH", "0123456789abcdef", "ABCD1234", "é", "\n", "\U0001f600", "x"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    rows = documents(texts)
    got = found_in(rows, S.scan_unseen(rows))
    assert got == {i: plainly(t) for i, t in enumerate(texts)}
    other = documents(["a -----BEGIN RSA PRIVATE KEY----- b", "ghp_" + "a1B2" * 9, "db://me:hunter22@host", "nothing here", None])
    kinds = {i: [k for _, _, k in s] for i, s in found_in(other, S.scan_unseen(other)).items()}
    assert kinds == {0: ["private_key"], 1: ["code_host"], 2: ["url_login"], 3: [], 4: []}
    assert S.findings(odd, S.scan_unseen(odd)).count() == odd.count()
    assert S.scan_unseen(odd.limit(0)).count() == 0


def test_ledger(documents):
    """Only texts and rule versions that no scan has seen are scanned."""
    old = documents(["token = abcdefgh", "plain", "token = abcdefgh"])
    first = written(S.scan_unseen(old), "ledger")
    assert first.count() == 2
    assert S.scan_unseen(old, first).count() == 0
    new = old.unionByName(documents(["plain", "password: 12345678"], start=3))
    second = S.scan_unseen(new, first)
    assert second.count() == 1
    ledger = written(first.unionByName(second), "ledger")
    assert found_in(new, ledger) == {0: [(0, 16, "assign")], 1: [], 2: [(0, 16, "assign")], 3: [], 4: [(0, 18, "assign")]}
    # A changed rule alone is run again, and what its old version found goes.
    stricter = (dataclasses.replace(S.RULES[0], shortest=9, version=2), *S.RULES[1:])
    third = written(S.scan_unseen(new, ledger, rules=stricter), "ledger")
    assert third.count() == 3 and {tuple(r.rules) for r in third.collect()} == {("assign@2",)}
    assert not any(found_in(new, ledger.unionByName(third), stricter).values())
