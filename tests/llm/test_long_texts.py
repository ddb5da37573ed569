"""Corpus operators on very long texts, empty tables and columns with clashing names."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

import corpus_pipeline
from snapweave.llm import boilerplate, privacy


def test_texts_of_very_many_shared_lines(spark):
    # Made-up pages of 20,000 lines; every second line is on all of them.
    texts = ["\n".join(f"shared {i}" if i % 2 else f"own {page} {i}" for i in range(20_000)) for page in range(12)]
    docs = spark.createDataFrame([(i, text, f"site{i}") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in boilerplate.remove_boilerplate(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == {i: "\n".join(text.split("\n")[::2]) for i, text in enumerate(texts)}
    assert {r.lines_removed for r in rows.values()} == {10_000}


def test_a_text_of_very_many_addresses(spark):
    # Made-up addresses.
    text = " ".join(f"to a{i}@x{i}.org" for i in range(20_000))
    started = time.monotonic()
    spans = spark.createDataFrame([(text,)], "text string").select(privacy.base_spans(F.col("text")).alias("spans")).first().spans
    assert [(s.start, s.stop, s.value) for s in spans] == [(m.start(), m.end(), m[0]) for m in re.finditer(r"a\S+", text)]
    assert time.monotonic() - started < 60


def test_an_empty_table_has_no_personal_data(spark):
    assert privacy.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_stages_keep_columns_that_operators_use_too(spark):
    # Made-up prose; the other columns are named like those that operators add.
    words = "the garden of red and blue plums is open until the evening, as it was in the years before."
    rows = [(i, f"Page {i}. {words}\nNumber {i} is near.", f"s{i}", "base", 7, "lines", "terms", 1.5) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, base string, kept int, lines_removed string, terms string, quality_score double")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_shared_lines, corpus_pipeline.redact):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == rows
