"""Licences, repeated passages, toxicity and quality rules."""

import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsmith.llm import licenses, quality, repeats, toxicity

WORDS = [a + b + c for a in "bdfgklmnprstvz" for b in "aeiou" for c in ("n", "r", "st", "l", "")]


def prose(rng, n):
    """Made-up words with some punctuation."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def test_licenses(documents, odd):
    mit = licenses.KNOWN[0][1]
    changed = "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(",", " , ").replace("SUBLICENSE", "sublicence")
    texts = [mit, changed, mit + " and more", "A story.\nLicenced under the Apache Licence, version 2.0\nThe end.", None]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(documents(texts)).collect()}
    assert got == {0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["Apache-2.0"]), 4: (None, [])}
    assert licenses.scan_licenses(odd).count() == odd.count()
    assert licenses.scan_licenses(odd.limit(0)).count() == 0


def test_long_licenses_and_headers(documents):
    """Whole licences in any line width, and headers that run over several lines."""
    folder = Path(licenses.__file__).parent / "license_texts"
    whole = {f.stem: f.read_text("utf-8") for f in sorted(folder.iterdir())}
    narrow = {name: "\n".join(f" * {line}" for line in textwrap.wrap(text, 60)) for name, text in whole.items() if name.startswith(("CC-", "BSL", "Unl"))}
    terms = whole["Apache-2.0"].split("APPENDIX")[0]
    headers = {
        "Apache-2.0": 'A story.\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file.',
        "GPL-3.0-or-later": "# tool - sorts\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# More text",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one. */",
        "CC-BY-SA-4.0": "A tale. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. The end.",
        "GPL-2.0-only": "A tool.\nReleased under the GPLv2.\nThe end.",
    }
    texts = [*whole.values(), *narrow.values(), terms, *headers.values()]
    got = [(r.license, r.notices) for r in licenses.scan_licenses(documents(texts)).orderBy("doc_id").collect()]
    n = len(texts) - len(headers)
    assert [x[0] for x in got[:n]] == [*whole, *narrow, "Apache-2.0"]
    assert got[n:] == [(None, [name]) for name in headers]


def test_repeated_passages(documents, odd):
    rng = random.Random(4)
    passage, line = prose(rng, 60), prose(rng, 12)
    texts = [
        f"{prose(rng, 30)}\n{passage}\n{prose(rng, 30)}",
        f"{prose(rng, 20)}\n{passage.upper()}\n{prose(rng, 20)}",
        f"{prose(rng, 25)} {passage} {prose(rng, 25)}",
        f"{line}\n{prose(rng, 40)}\n{line}",
        prose(rng, 50),
        "yes\nno\nyes",
        "yes",
    ]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(texts)).collect()}
    for i in (0, 4, 5, 6):
        assert got[i].text == texts[i] and got[i].removed == []
    assert got[1].text == texts[1].replace(passage.upper() + "\n", "")
    # Inside a line the ends of the passage may stay, but no long stretch of it.
    words = passage.split()
    assert not any(" ".join(words[k : k + 20]) in got[2].text for k in range(40))
    assert got[2].text[:100] == texts[2][:100] and got[2].text[-100:] == texts[2][-100:]
    assert got[3].text == texts[3][: -len(line)]
    for i, row in got.items():
        text = texts[i]
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert text == row.text
    kept = repeats.without_repeats(odd)
    assert kept.columns == odd.columns and kept.count() == odd.count()
    assert kept.where("text is null").count() == 1 and kept.where("doc_id is null and text = 'no id'").count() == 2
    assert repeats.without_repeats(odd.limit(0)).count() == 0


def test_repeated_passages_without_spaces(documents):
    """Made-up paragraphs in scripts that put no spaces between words."""
    rng = random.Random(5)

    def signs(n, first, last):
        return "".join(chr(rng.randint(first, last)) + ("，" if k % 12 == 11 and first > 0x3000 else "") for k in range(n))

    for script in ((0x4E00, 0x9FA0), (0x0E01, 0x0E2E)):
        passage, short = signs(240, *script), signs(10, *script)
        texts = [f"{signs(90, *script)}{passage}{signs(90, *script)}\n{short}", f"{signs(80, *script)}{passage}{signs(80, *script)}\n{short}", f"{signs(50, *script)}\n{passage}\n{signs(30, *script)}\n{short}"]
        got = {r.doc_id: r.text for r in repeats.remove_repeats(documents(texts)).collect()}
        assert got[0] == texts[0]
        for i in (1, 2):
            assert not any(passage[k : k + 60] in got[i] for k in range(180))
            assert got[i][:50] == texts[i][:50] and got[i].endswith(short)


def test_repeated_runs_of_one_word(documents):
    """A run of one word, or of a short phrase, inside lines that are different."""
    rng = random.Random(6)
    for run in ("na " * 60, "one two three " * 20):
        texts = [f"{prose(rng, 30)} {run}{prose(rng, 30)}" for _ in range(2)]
        got = {r.doc_id: r.text for r in repeats.remove_repeats(documents(texts)).collect()}
        assert got[0] == texts[0]
        assert run[:60] not in got[1] and got[1][:80] == texts[1][:80] and got[1][-80:] == texts[1][-80:]


def test_toxicity_in_long_words():
    """Made-up insults late in words that are joined without spaces."""
    rng = random.Random(10)

    def text(bad, n=40):
        words = re.findall(r"\w+", prose(rng, n))
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words) // 2, len(words)), rng.choice(["gromblat", "vexhund", "skurzwik"]))
        return words

    labels = [int(i % 3 == 0) for i in range(600)]
    known = toxicity._WordScores(toxicity.fit([" ".join(text(y)) for y in labels], labels))
    for joint in ("_", ""):
        right = sum((toxicity.score_text(joint.join(text(i % 2)), known) >= toxicity.THRESHOLD) == i % 2 for i in range(100))
        assert right >= 90


def test_toxicity_of_long_clean_texts():
    """Thousands of unremarkable windows do not add up; one strong window still counts."""
    model = np.zeros(toxicity.BUCKETS + 2, np.float32)
    model[-2:] = 10, -5  # usual number of windows, odds of each
    known = toxicity._WordScores(model)
    known["gromblat"] = 80.0  # made-up insult
    assert toxicity.score_text("word " * 40_000, known) < 0.1
    assert toxicity.score_text("word " * 40_000 + "gromblat", known) > toxicity.THRESHOLD


def test_clean_texts_joined_to_a_very_long_one_stay_clean():
    """Made-up insults are learned from short texts; 100,000 words without any are clean."""
    rng = random.Random(11)
    labels = [int(i % 4 == 0) for i in range(800)]
    insults = lambda y: " gromblat vexhund skurzwik" * y
    known = toxicity._WordScores(toxicity.fit([prose(rng, 60) + insults(y) for y in labels], labels))
    long = prose(rng, 100_000)
    assert toxicity.score_text(long, known) < toxicity.THRESHOLD
    assert toxicity.score_text(long + insults(1) * 300, known) >= toxicity.THRESHOLD


def test_toxicity_on_unseen_forms(spark, documents, odd):
    rng = random.Random(9)
    # Made-up insults; the tests use endings that training never saw.
    insult = lambda endings: rng.choice(["gromblat", "vexhund", "skurzwik"]) + rng.choice(endings)
    def text(bad, endings):
        words = prose(rng, rng.choice([40, 300])).split()
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words)), insult(endings))
        return " ".join(words)
    labelled = [(text(i % 3 == 0, ["", "er", "s"]), int(i % 3 == 0)) for i in range(600)]
    unseen = [(text(i % 2, ["ing", "o", "ly!"]), i % 2) for i in range(200)]
    docs = documents([t for t, _ in labelled + unseen])
    labels = spark.createDataFrame([(i, y, 1) for i, (_, y) in enumerate(labelled)], "doc_id long, toxic int, text int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    right = sum(got[600 + i].predicted == y for i, (_, y) in enumerate(unseen))
    assert right >= 190
    scored = toxicity.score_documents(docs.unionByName(odd), labels)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.count() == 800 + odd.count()
    assert toxicity.score_documents(odd, labels.limit(0)).agg(F.max("score")).first()[0] == 0
    assert toxicity.score_documents(odd.limit(0), labels).count() == 0


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(windows) < 2000 else set(range(len(words)))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(documents, odd):
    rng = random.Random(2)
    pool = "a b c d".split()
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += ["a\nb\n\na\n \n \nb", "x #1 <b> $\x0b%\r\n&|*", "one two three four five " * 2]
    rows = documents(texts).unionByName(odd)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = sorted((-1 if r.doc_id is None else r.doc_id, *plain_measures(r.text)) for r in rows.collect())
    got = quality.apply_rules(rows).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *(r[n] for n in names)) for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.apply_rules(odd.limit(0)).count() == 0


def test_quality_limits_follow_the_source(documents):
    rng = random.Random(3)
    plain = documents([prose(rng, 80) for _ in range(300)])
    # A source in which symbols are usual, and one in which they aren't.
    marked = documents([re.sub(" ", " ## ", prose(rng, 60)) for _ in range(300)], 1000).withColumn("source", F.lit("code"))
    stray = documents([re.sub(" ", " ## ", prose(rng, 60))], 2000)
    got = {r.doc_id: r.kept for r in quality.apply_rules(plain.unionByName(marked).unionByName(stray)).collect()}
    assert not got.pop(2000)
    assert sum(got.values()) >= 590
