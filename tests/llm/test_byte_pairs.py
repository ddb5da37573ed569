"""Byte-pair ids against those of the tiktoken library."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest

from snapweave.llm import byte_pairs

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_ids_equal_the_library_also_for_many_long_words(monkeypatch):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "TOGETHER", 2_000)
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Made-up texts: clauses without spaces, repeated letters, and mixed ones.
    draw = random.Random(6)
    texts = ["，".join("".join(draw.choices("的一是不了人我在有他这中大来上国", k=30)) for _ in range(40)), "a" * 500, "ab" * 300 + " aaab" * 9, "", "don't  stop\n\n12 été"]
    texts += ["".join(draw.choices("aab nté的 .", k=200)) for _ in range(40)]
    ids, starts = byte_pairs.PairEncoder(path).encode(texts)
    assert [part.tolist() for part in np.split(ids, starts[1:-1])] == [library.encode_ordinary(text) for text in texts]
