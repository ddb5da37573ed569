"""Corpus operators on small tables, odd rows included, against plain computations."""

from __future__ import annotations

import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapweave.llm import boilerplate, byte_pairs, chat, exact_dedup, fingerprints, near_join, packing, privacy, quality, token_files
from snapweave.llm.words import distinct_sets
from snapweave.sources.shared import shared_folder

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
WORDS = "red blue green black white brown grey pink gold teal lime navy plum rust sand".split()
LONG = " ".join(WORDS[i % 15] + str(i) for i in range(300))
#: Made up for the tests: null, empty and blank texts, repeats, near copies, a long word.
TEXTS = [
    None, "", "  \n ", "one two", "One  TWO", LONG, LONG + " end", LONG.replace("red0", "x"), LONG[:900],
    "a" * 3000, "mail jo@x.org\nor +1 (555) 010-9999", "été \U0001f600 <|endoftext|>", LONG,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"site{i}", "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_chats_read_back_with_control_strings_and_merged_turns(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "a<|im_end|>"), (1, 1, "user", None), (1, 2, "assistant", "<\\|x<|im_sep|>"), (1, 300, "assistant", "b"), (None, 0, None, "c")]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    text = chat.formatted_text(F.col("segments"))
    rows = {r[0]: r[1:] for r in found.select("conv_id", chat.read_turns(text), chat.loss_text(F.col("segments")), text).collect()}
    assert [tuple(t) for t in rows[1][0]] == [("user", "a<|im_end|>"), ("user", ""), ("assistant", "<\\|x<|im_sep|>"), ("assistant", "b")]
    assert rows[1][1] == "<\\|x<|im_sep|>b" and rows[1][2].count("<|im_start|>") == 2
    assert [tuple(t) for t in rows[None][0]] == [("", "c")]


def test_linked_documents_equal_brute_force(docs, nothing):
    sets = [set(s.tolist()) for s in distinct_sets(pa.array(TEXTS))]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    rows = near_join.link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert near_join.link_documents(nothing).collect() == []


@pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
def test_token_files_and_packing_keep_every_id(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    want = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in enumerate(TEXTS)}
    folder = shared_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, path, 0)
    rows = token_files.read_token_files(spark, folder).orderBy("key").collect()
    assert {r.key: bytes(r.ids) for r in rows} == want
    assert [r.start for r in rows] == np.cumsum([0, *[len(want[i]) // 4 for i in range(len(TEXTS) - 1)]]).tolist()
    pieces = packing.pack_documents(docs, path).orderBy("doc_id", "start").collect()
    assert {i: b"".join(bytes(p.ids) for p in pieces if p.doc_id == i) for i in want} == want


def test_closest_rests_are_ranked_by_all_their_terms():
    draw = np.random.default_rng(3)
    rests = [draw.zipf(1.3, n).clip(1, 400).astype(np.uint32) for n in draw.integers(50, 400, 60)]
    weights = draw.random(401) + 0.1
    mean = np.mean([len(x) for x in rests])
    index, free = packing.Index(rests, weights), np.arange(60) % 3 > 0

    def score(query: np.ndarray, rest: np.ndarray) -> float:
        counts = [(t, np.count_nonzero(rest == t)) for t in set(query.tolist())]
        return sum(weights[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(rest) / mean)) for t, n in counts)

    want = [sorted(range(60), key=lambda i: -score(query, rests[i])) for query in rests]
    assert [index.closest(query).tolist() for query in rests] == want
    index.keep(free)
    assert [index.closest(query).tolist() for query in rests] == [[i for i in order if free[i]] for order in want]


def test_a_block_decodes_from_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.5, 400_000).clip(1, 500).astype(np.uint32)
    kinds, counts = np.unique(ids, return_counts=True)
    table = token_files.table_of(kinds, counts)
    stream, states, places = token_files.pack(ids, table)
    symbols = np.repeat(np.arange(len(table[0]), dtype=np.uint32), table[0].astype(np.int64))
    part = token_files.unpack(stream, states, places, len(ids), table, symbols, first=2)
    assert (part == ids[2 * token_files.STEPS * token_files.LANES :]).all()
    assert zlib.crc32(token_files.unpack(stream, states, places, len(ids), table, symbols).tobytes()) == zlib.crc32(ids.tobytes())


@pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
def test_byte_pairs_decode_to_the_same_bytes(docs):
    path = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode(byte_pairs.encode(docs, path), path).collect()
    assert {r.doc_id: bytes(r.bytes) for r in rows} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_personal_data_is_replaced(docs):
    found = privacy.find_personal_data(docs).where("doc_id IN (0, 10)").orderBy("doc_id")
    texts = [r[0] for r in found.select(privacy.redacted(F.col("text"), F.sort_array(F.concat("base", "terms")))).collect()]
    assert texts == [None, "mail <EMAIL>\nor <PHONE>"]


def test_words_that_disclose_an_address_are_replaced_in_its_texts(spark):
    # Made-up people and addresses: one address is in one text, the other in five.
    texts = ["write to us at the garden"] * 100 + ["write to Al at jo@x.org", "the Orchid garden"] + ["write to the orchid at bo@x.org"] * 5
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("doc_id", privacy.redacted(F.col("text"), F.sort_array(F.concat("base", "terms")))).collect()
    want = texts[:100] + ["write to  at <EMAIL>", "the Orchid garden"] + ["write to the <TERM> at <EMAIL>"] * 5
    assert dict(map(tuple, rows)) == dict(enumerate(want))


def test_lines_of_many_sites_go_and_copies_stay(spark):
    rows = [(i, f"own words of page {i} and some more of them\nAll rights reserved", f"s{i}") for i in range(12)] + [(99, None, None), (98, "All rights reserved", "s1")]
    out = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = {r.doc_id: r.text for r in out}
    assert texts[3] == "own words of page 3 and some more of them" and texts[99] is None and texts[98] == "All rights reserved"


def test_long_notices_leave_short_pages_and_copied_pages_stay_whole(spark):
    notice = "All rights reserved. " * 20
    rows = [(i, f"page {i}\n{notice}", f"s{i}") for i in range(12)] + [(20 + i, "a copied page\nof two lines", f"s{i}") for i in range(12)]
    rows += [(40, "a copied page\nand an answer", "s1")]
    out = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in out} == {i: f"page {i}" if i < 12 else text for i, text, _ in rows}


def test_exact_copies_keep_the_largest_id(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/docs")
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(spark, f"{scratch}/docs").collect()}
    assert (rows[5].keep_id, rows[5].group_size, rows[5].kept, rows[12].kept) == (12, 2, False, True)
    assert (rows[0].keep_id, rows[1].kept) == (1, True) and len(rows) == len(TEXTS)


def test_seen_texts_are_kept_on_disk(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/docs")
    exact_dedup.update_groups(spark, f"{scratch}/docs", f"{scratch}/state")
    kinds = {path.suffix for path in Path(scratch, "state/checkpoint/state").rglob("[0-9]*.*")}
    assert kinds & {".zip", ".changelog"} and ".delta" not in kinds


def test_one_of_alike_stays_also_with_null_and_repeated_ids(spark):
    rows = [(None, "one text without an id"), (None, "another text without an id"), (7, "first of two"), (7, "second of the two"),
            (None, LONG), (9, LONG), (8, LONG + " end")]
    kept = corpus_pipeline.keep_one_of_alike(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*rows[:4], rows[6]], key=str)


def test_fingerprints_estimate_likeness_and_merge(docs):
    marks = docs.select("doc_id", fingerprints.fingerprint("text").alias("f"))
    a, b = (marks.where(F.col("doc_id") == i).select(F.col("f").alias(n)) for i, n in ((5, "a"), (8, "b")))
    row = a.crossJoin(b).select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a"))).first()
    x, y = (set(s.tolist()) for s in distinct_sets(pa.array([TEXTS[5], TEXTS[8]])))
    assert abs(row[0] - len(x & y) / len(x | y)) < 0.15 and row[1] > 0.8


def test_quality_separates_junk_from_prose(spark):
    prose = [(i, re.sub(r"\d", "", LONG[i : i + 400]) + ". And so on, as usual.") for i in range(80)]
    junk = [(100 + i, "BUY!! " * (20 + i)) for i in range(20)] + [(999, None)]
    rows = spark.createDataFrame(prose + junk, "doc_id long, text string")
    kept = {r.doc_id for r in quality.score(rows, quality.train(rows)).where("kept").collect()}
    assert kept == set(range(80))
