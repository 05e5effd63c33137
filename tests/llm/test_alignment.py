"""Tokenizer alignment against a version that compares all pairs of tokens."""

import collections
import hashlib
import os
import random

import sentencepiece
import tokenizers

from cardsmith.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((at, at + len(data), i))
        at += len(data)
    return out


def by_all_pairs(texts):
    a_file, b_file = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_file.encode_special_tokens = True
    letters, names = alignment.byte_letters(), {i: t for t, i in a_file.get_vocab().items()}
    rows, held = [], collections.Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a = spans((i, bytes(letters[c] for c in names[i])) for i in a_file.encode(" " + (text or ""), add_special_tokens=False).ids)
        b = spans((i, bytes([int(b_file.id_to_piece(i)[3:5], 16)]) if b_file.is_byte(i) else b_file.id_to_piece(i).replace("▁", " ").encode()) for i in b_file.encode(text or ""))
        spelled = a and b and a[-1][1] == b[-1][1] == len(data)
        if not text or not spelled or any("▁" in t for t in text):
            rows.append((0, 0, 0, "", []))
            continue
        links = [(i, j) for s, e, i in a for u, v, j in b if s < v and u < e]
        held.update(set(links))
        groups, at = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if at < e <= end) for side in (a, b)))
            at = end
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    best = collections.defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(a, b, g, len(links), sha, sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links)) for a, b, g, sha, links in rows], held


def test_alignment(documents, odd):
    rng = random.Random(5)
    # Made-up texts of characters and marks that tokenizers treat in odd ways.
    parts = [*(" " * 9), "\n", "\r", "\t", *"abcdeXYZ'019.,;!?-_<>é", "ß", "İ", "漢", "字", "́", "\U0001f600", "\x00", "</s>", "<|endoftext|>", "<0x0A>", "the", "and", "'ll"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)] + [None, "", " ", "a ▁ b", "  two   gaps \n x  "]
    summed, mapping = alignment.align_tokenizers(documents(texts), *FILES)
    want, held = by_all_pairs(texts)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert [tuple(r) for r in summed.orderBy("doc_id").select(columns).collect()] == want
    assert {(r.a_id, r.b_id): r.n_documents for r in mapping.collect()} == held
    assert alignment.align_tokenizers(odd, *FILES)[0].count() == odd.count()
    assert alignment.align_tokenizers(odd.limit(0), *FILES)[0].count() == 0
