"""Aligned tokens against whole-text encodings and a plain search for overlaps."""

from __future__ import annotations

import json
import os
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapweave.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
BYTE, PIECE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)))
def test_common_ends_are_those_of_both_lists(a, b):
    a, b = sorted(a), sorted(b)
    at_a, at_b = alignment.common_ends(a, b)
    assert [a[i] for i in at_a] == [b[i] for i in at_b] == sorted({*a} & {*b})


@cache
def vocabularies() -> tuple:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(BYTE)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=PIECE)


def plainly(text: str | None) -> tuple[int, int, str, list]:
    """Numbers of tokens, groups and links of a text, by encoding it whole and comparing all tokens."""
    if not text:
        return 0, 0, "", []
    a_file, b_file = vocabularies()
    a, b = a_file.encode(" " + text, add_special_tokens=False), b_file.encode(text)
    bytes_a = [bytes(alignment._byte_letters()[c] for c in t) for t in a.tokens]
    bytes_b = [bytes([int(p[3:5], 16)]) if b_file.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_file.id_to_piece(i)) for i in b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, "", []

    def spans(parts: list) -> list:
        at, out = 0, []
        for part in parts:
            out.append((at, at + len(part)))
            at += len(part)
        return out

    own, other = spans(bytes_a), spans(bytes_b)
    cuts = sorted({e for _, e in own} & {e for _, e in other})
    groups, last = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, part, strict=True) if last < e <= cut) for ids, part in ((a.ids, own), (b, other))))
        last = cut
    linked = [(i, j) for i, (s, e) in zip(a.ids, own, strict=True) for j, (s2, e2) in zip(b, other, strict=True) if s < e2 and s2 < e]
    return len(own), len(other), ";".join(groups), linked


@needs_files
def test_aligned_texts_equal_whole_encodings(spark):
    # Made-up texts: odd white space, control strings, marks that one vocabulary changes, and broken words.
    texts = [None, "", " ", "  ", "\n", "Hello  world ", " lead", "tail  ", "a <s> b </s>\n été \t x <unk> <|endoftext|>", "▁ odd", "fine ▁x fine",
             "x\x00y ﬁ ½ é", "你好 世界", "a\x1c b\x85 c\xa0 d  e", "  x \n  y", "moren't 12345 6", "same text", "same text"]
    draw = random.Random(8)
    texts += ["".join(draw.choices("ab \n\t.,'é世\U0001f600　1<s>\r\xa0​", k=draw.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = alignment.align(docs, BYTE, PIECE)
    want = [plainly(t) for t in texts]
    for row in aligned.collect():
        n_a, n_b, groups, linked = want[row.doc_id]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), repr(texts[row.doc_id])
        assert {(x.a, x.b): x.n for x in row.links} == Counter(linked)
    counts = Counter(pair for *_, linked in want for pair in linked)
    best: dict = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row in alignment.rate_links(aligned).collect():
        linked = want[row.doc_id][3]
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(linked), sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked))
    assert alignment.rate_links(alignment.align(docs.where("false"), BYTE, PIECE)).collect() == []


@needs_files
def test_byte_letters_are_those_of_the_vocabulary():
    with open(BYTE, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    assert {*alignment._byte_letters()} == {token for token in vocabulary if len(token) == 1}
