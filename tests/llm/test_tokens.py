"""Token ids put together from pieces of texts equal those of the whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from snapweave.llm.packing import Index
from snapweave.llm.tokens import WordTokenizer

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
#: Made up for the test: letters, marks and white space of many kinds, to be joined at random.
BITS = [
    " ", " ", " ", "\n", "\n", "\t", "\r\n", "a", "the", "Word", "don't", "'", "é", "ß", "İ", "Σ", "×", "ж", "中", "、",
    "　", " ", "\u0085", " ", "́", "̸", "=", ",", ".", ")", "12", "½", "😀", "\x1c", "\x00", "<|endoftext|>", "か",
]


@pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_have_the_ids_of_whole_texts(name):
    draw = random.Random(7)
    texts = ["Aİ, b", "İ.\nc", "", None, *("".join(draw.choices(BITS, k=draw.randint(0, 14))) for _ in range(5000))]
    tokenizer = WordTokenizer(f"{VOCABULARIES}/{name}", max_pieces=2000)
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        ids, starts = tokenizer.encode(pa.array(some, pa.string()))
        whole = [tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids for text in some]
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == whole


@pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
def test_a_word_is_remembered_once_whatever_mark_follows():
    tokenizer = WordTokenizer(f"{VOCABULARIES}/byte_bpe_50k.json")
    tokenizer.encode(pa.array(["so red, red. red; red: red! red\nred, red."]))
    assert sorted(tokenizer.known.to_pylist()) == sorted(["so", " red", "\nred", ",", ".", ";", ":", "!"])


def test_common_and_rare_terms_rank_the_same_way():
    draw = np.random.default_rng(3)
    rests = [np.concatenate([draw.integers(0, 6, 20), draw.integers(6, 400, 10)]).astype("<u2") for _ in range(60)]
    weights = draw.random(400) + 0.1
    index, lengths = Index(rests, weights), np.array([len(x) for x in rests])
    free = np.arange(60) % 3 > 0

    def score(query, rest):
        terms, n = np.unique(rest, return_counts=True)
        return (np.isin(terms, query) * weights[terms] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(rest) / lengths.mean()))).sum()

    for kept in (np.ones(60, bool), free):
        index.keep(kept)
        for query in rests[:5]:
            expected = np.array([score(query, rest) for rest in rests])
            found = index.closest(query)
            assert set(found) == set(np.flatnonzero(kept & (expected > 0)))
            assert (np.diff(expected[found]) < 1e-9).all()
