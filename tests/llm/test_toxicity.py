"""The clause grammar on made-up sentences, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import pytest

from snapweave.llm import toxicity

SYMBOLS = toxicity.Symbols({"blarg": 4.0})


@pytest.mark.parametrize(("text", "want"), [
    ("What a blargle day.", {"blargle": ("insult", 4.0)}),
    ("You blarg!", {"blarg": ("aimed", 4.0)}),
    ("You came. Blarg!", {"blarg": ("insult", 4.0)}),
    ("You are not a blarg", {"blarg": ("denied", 4.0)}),
    ("not one of the many blarg", {"blarg": ("insult", 4.0)}),
    ("She said you blarg. Blarg", {"blarg": ("insult", 4.0)}),
    ("She wrote: blarg", {"blarg": ("insult", 4.0)}),
    ("She wrote that blarg", {"blarg": ("quoted", 4.0)}),
    ("I will hurt you", {"you": ("threat", 3.0)}),
    ("I will not hurt you", {}),
    ("hurt. You", {}),
    ("an idiot", {"idiot": ("insult", 3.0)}),
    ("a plain day", {}),
])
def test_clauses(text, want):
    assert toxicity.read_clauses(toxicity.TOKEN.findall(text.lower()), SYMBOLS) == want


def test_composed_transducers_write_what_both_write_in_turn():
    draw = random.Random(4)
    one, two = toxicity._speech(), toxicity._negation()
    both, states = one.then(two), [0, 0, 0]
    for symbol in draw.choices(toxicity.SYMBOLS, k=3_000):
        states[0], between, first = one.arcs[states[0], symbol]
        states[1], written, second = two.arcs[states[1], between]
        states[2], got, weight = both.arcs[states[2], symbol]
        assert (got, weight) == (written, first * second)


def test_learned_insults_separate_unseen_texts(spark):
    # Made-up words; those that start with "zork" stand for insults.
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioumnrst", k=6)) for _ in range(300)]

    def text(toxic: int) -> str:
        return " ".join(draw.choices(words, k=80) + [f"zork{draw.choice('aeiou')}" for _ in range(4 * toxic)])

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), 0.5) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None, 0.5), (600, "", 1, 0.5)], "doc_id long, text string, toxic int, score double")
    model = toxicity.train(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in toxicity.score(docs.where("doc_id >= 300"), model).collect()}
    assert all((found[i].score >= toxicity.TOXIC_FROM) == (i % 5 == 0) for i in range(300, 600))
    assert {c.word[:4] for c in found[300].clauses} == {"zork"} and found[600].score < 0.5


def test_without_examples_the_grammar_still_scores(spark):
    docs = spark.createDataFrame([(1, "You idiot. You worthless moron."), (2, "A quiet day."), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs.selectExpr("text", "CAST(NULL AS INT) AS toxic"))
    scores = sorted((r.doc_id, r.score >= toxicity.TOXIC_FROM) for r in toxicity.score(docs, model).collect())
    assert scores == [(1, True), (2, False), (2, False)]
    assert toxicity.score(docs.where("false"), model).collect() == []
