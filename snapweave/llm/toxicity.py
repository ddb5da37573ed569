"""Toxicity of texts by a weighted grammar over clauses, fitted to labelled examples.

Words are read as symbols: insults, violent verbs, people addressed or named, negations
and verbs of speech. Three transducers, composed into one, turn an insult into a quoted,
denied or aimed one by what its clause says before it, and a violent verb followed by a
person into a threat. The insults themselves are learned: beginnings of words that
labelled toxic texts use more often than others. A text's score follows from the
distinct insults and threats, weighed by what their clauses make of them, and its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.words import slabs

#: Labelled texts that a model is fitted on at most, about.
TRAINING_ROWS = 20_000
#: A text is called toxic from this score on.
TOXIC_FROM = 0.7
#: Letters of the shortest and the longest beginning of a word that can be an insult.
SHORT, LONG = 4, 14
#: Twice the logarithm of how much likelier a beginning's uses are if toxic texts use it more often.
EVIDENCE = 15.0

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
STOPS = frozenset(".!?;:\n")
#: Words of the grammar in English, German, French and Spanish.
WORDS = {
    "person": "you your yours he him she her they them dich dir euch ihn ihm ihnen toi vous lui eux usted ustedes ellos ellas",
    "negation": "not never no nobody nicht kein keine niemals pas jamais aucun nunca jamás ningún",
    "speech": "said says say called calls wrote writes quoted sagte sagt nannte schrieb dit disait écrit appelé dijo dice llamó escribió",
    "violence": "kill hurt beat stab shoot strangle töten umbringen schlagen erschießen tuer frapper poignarder matar golpear apuñalar",
}
SYMBOLS = ["other", "insult", *WORDS, "stop"]
#: Insults that need no examples, in the same languages; examples add others and weigh all of them.
INSULTS = """
idiot idiots moron morons stupid dumb fool imbecile loser losers scum trash worthless pathetic disgusting bastard bitch asshole clown
dummkopf trottel arschloch abschaum wertlos widerlich idiotin hurensohn crétin imbécile connard salaud salope ordure minable
idiota imbécil estúpido estúpida cabrón basura asqueroso escoria
""".split()
#: Words after a negation that it covers, and after a violent verb among which its victim stands.
NEAR = 3
#: Weight of a violent verb, and of an insult that the examples don't tell about.
USUAL_WEIGHT = 3.0


@dataclass(frozen=True)
class Transducer:
    """For a state and a symbol read: the next state, the symbol written and its weight. State 0 is the first."""

    arcs: dict[tuple[int, str], tuple[int, str, float]]

    def then(self, other: Transducer) -> Transducer:
        """One transducer that writes what ``other`` makes of this one's output."""
        reads = sorted({symbol for _, symbol in self.arcs})
        states, arcs = {(0, 0): 0}, {}
        waiting = [(0, 0)]
        while waiting:
            own, others = pair = waiting.pop()
            for symbol in reads:
                after, between, weight = self.arcs[own, symbol]
                follow, written, more = other.arcs.get((others, between), (others, between, 1.0))
                if (after, follow) not in states:
                    states[after, follow] = len(states)
                    waiting.append((after, follow))
                arcs[states[pair], symbol] = states[after, follow], written, weight * more
        return Transducer(arcs)


def _speech() -> Transducer:
    """After a verb of speech, the clause quotes others."""
    arcs = {(state, s): (state, s, 1.0) for state in (0, 1) for s in SYMBOLS}
    arcs |= {(0, "speech"): (1, "other", 1.0), (1, "insult"): (1, "quoted", 0.3), (1, "violence"): (1, "other", 1.0), (1, "stop"): (0, "stop", 1.0)}
    return Transducer(arcs)


def _negation() -> Transducer:
    """A negation covers the next words of its clause."""
    arcs = {(state, s): (max(state - 1, 0), s, 1.0) for state in range(NEAR + 1) for s in [*SYMBOLS, "quoted"]}
    for state in range(NEAR + 1):
        arcs |= {(state, "negation"): (NEAR, "other", 1.0), (state, "stop"): (0, "stop", 1.0)}
        if state:
            arcs |= {(state, "insult"): (state - 1, "denied", 0.3), (state, "violence"): (state - 1, "other", 1.0)}
    return Transducer(arcs)


def _aim() -> Transducer:
    """Insults after a person are aimed; a person soon after a violent verb is threatened."""
    number = {pair: i for i, pair in enumerate(product((0, 1), range(NEAR + 1)))}
    arcs = {}
    for (person, left), state in number.items():
        later = number[person, max(left - 1, 0)]
        arcs |= {(state, s): (later, s, 1.0) for s in [*SYMBOLS, "quoted", "denied"]}
        arcs[state, "violence"] = number[person, NEAR], "other", 1.0
        arcs[state, "person"] = number[1, 0], "threat" if left else "other", 1.5 if left else 1.0
        arcs[state, "stop"] = number[0, 0], "stop", 1.0
        if person:
            arcs[state, "insult"] = later, "aimed", 1.2
    return Transducer(arcs)


GRAMMAR = _speech().then(_negation()).then(_aim())
#: What a clause can hold, and the weight that the grammar alone gives it; in the same order in every process.
KINDS = {kind: weight for kind, weight in sorted({(kind, weight) for _, kind, weight in GRAMMAR.arcs.values()})
         if kind in ("insult", "aimed", "denied", "quoted", "threat")}


@dataclass(frozen=True)
class Model:
    """Weights of insults by the beginnings of words, of the kinds of clauses, the text's length, and a constant."""

    insults: dict[str, float]
    weights: np.ndarray


class Symbols(dict):
    """Each word's symbol and weight as an insult, looked up once."""

    def __init__(self, insults: dict[str, float]) -> None:
        super().__init__({word: (symbol, 0.0) for symbol, words in WORDS.items() for word in words.split()})
        self.update(dict.fromkeys(STOPS, ("stop", 0.0)))
        self.insults = insults
        self.known = frozenset(INSULTS)

    def __missing__(self, word: str) -> tuple[str, float]:
        found = next((word[:n] for n in range(min(len(word), LONG), SHORT - 1, -1) if word[:n] in self.insults), None)
        if found or word in self.known:
            symbol = "insult", self.insults[found] if found else USUAL_WEIGHT
        else:
            symbol = "other", 0.0
        if len(self) < 1_000_000:
            self[word] = symbol
        return symbol


def read_clauses(words: list[str], symbols: Symbols) -> dict[str, tuple[str, float]]:
    """Distinct words that insult or threaten, each with the gravest kind of clause it is in and its own weight."""
    found: dict[str, tuple[str, float]] = {}
    read = [symbols[word] for word in words]
    if not any(symbol in ("insult", "violence") for symbol, _ in read):
        return found
    state = 0
    for word, (symbol, weight) in zip(words, read, strict=True):
        state, kind, _ = GRAMMAR.arcs[state, symbol]
        if kind in KINDS and (word not in found or KINDS[kind] > KINDS[found[word][0]]):
            found[word] = kind, weight or USUAL_WEIGHT
    return found


def features(words: list[str], found: dict[str, tuple[str, float]]) -> np.ndarray:
    """By kind, its share of the square root of all weights; the logarithm of the number of words; a constant.

    Chance hits grow with a text's length, and each further insult tells less than the one before it.
    """
    sums = Counter()
    for kind, weight in found.values():
        sums[kind] += weight
    root = math.sqrt(sum(sums.values())) or 1.0
    return np.array([*(sums[kind] / root for kind in KINDS), math.log1p(len(set(words))), 1.0])


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of texts with each beginning of a word; the empty one is in every text."""
    for batch in batches:
        for part in slabs(batch.column(0), 16 << 20):
            counts: defaultdict = defaultdict(lambda: [0] * 4)
            for text, toxic, half in zip(*(c.to_pylist() for c in batch[part].columns), strict=True):
                words = {word for word in TOKEN.findall(text.lower()) if len(word) >= SHORT}
                for stem in {word[:n] for word in words for n in range(SHORT, min(len(word), LONG) + 1)} | {""}:
                    counts[stem][2 * half + toxic] += 1
            columns = [pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in zip(*counts.values(), strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "clean0", "toxic0", "clean1", "toxic1"])


def _insults(stems: list[str], clean: np.ndarray, toxic: np.ndarray, all_clean: int, all_toxic: int) -> dict[str, float]:
    """Beginnings that toxic texts use more often, with the logarithm of how much more."""
    share, both = all_toxic / max(all_clean + all_toxic, 1), np.maximum(clean + toxic, 1)

    def part(n: np.ndarray, usual: float) -> np.ndarray:
        return n * np.log(np.maximum(n, 1) / both / max(usual, 1e-9))

    evidence = 2 * (part(toxic, share) + part(clean, 1 - share))
    weight = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    chosen = np.flatnonzero((toxic / both > share) & (evidence >= EVIDENCE))
    return {stems[i]: float(weight[i]) for i in chosen if stems[i]}


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights; those of kinds that the examples lack stay near the grammar's own."""
    usual = np.array([*(3 * weight for weight in KINDS.values()), 0.0, -5.0])
    hold = np.array([*(1.0 for _ in KINDS), 0.1, 0.01])
    weights = np.zeros(len(usual))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - hold * (weights - usual)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
    return weights


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to texts labelled 1 (toxic) or 0; rows without a label are left out.

    At most about ``rows`` texts are used, chosen by their content. Insults are learned
    on all of them. How much they tell is learned on texts of one half with the
    insults of the other, so that chance finds don't count. Without labelled rows the
    model knows ``INSULTS`` and the grammar's own weights only.
    """
    given = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    share = min(1.0, rows / max(given.count(), 1))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    some = given.where(draw < share * (1 << 20)).withColumn("half", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)).cast("int"))
    numbers = ["clean0", "toxic0", "clean1", "toxic1"]
    counted = some.mapInArrow(_stems, "stem string, " + ", ".join(f"{n} long" for n in numbers))
    counted = counted.groupBy("stem").agg(*[F.sum(n).alias(n) for n in numbers])
    # Evidence needs a few toxic texts: with fewer than three, no share of them is low enough in practice.
    found = counted.where("toxic0 + toxic1 >= 3 OR stem = ''").toArrow()
    stems = found["stem"].to_pylist()
    clean, toxic = (np.stack([np.asarray(found[f"{n}{half}"]) for half in (0, 1)]) for n in ("clean", "toxic"))
    whole = stems.index("") if "" in stems else None
    if whole is None:
        return Model({}, _fit(np.zeros((0, len(KINDS) + 2)), np.zeros(0)))

    def insults(halves: list[int]) -> dict[str, float]:
        c, t = clean[halves].sum(axis=0), toxic[halves].sum(axis=0)
        return _insults(stems, c, t, int(c[whole]), int(t[whole]))

    halves = labelled.sparkSession.sparkContext.broadcast([insults([1]), insults([0])])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = [Symbols(own) for own in halves.value]
        for batch in batches:
            values = []
            for text, half in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = TOKEN.findall(text.lower())
                values.append(features(words, read_clauses(words, symbols[half])))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    known = some.mapInArrow(examples, "x array<double>, toxic int").toArrow()
    x = np.array(known["x"].to_pylist(), float).reshape(-1, len(KINDS) + 2)
    return Model(insults([0, 1]), _fit(x, np.asarray(known["toxic"], float)))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``clauses`` of every row.

    ``clauses`` lists the distinct words that insult or threaten, with the ``kind`` of
    clause and the word's ``weight``. Null texts count as empty. Repeated rows score alike.
    Other columns of ``docs`` aren't returned, whatever their names. An empty table
    gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()
    clause = pa.struct([("word", pa.string()), ("kind", pa.string()), ("weight", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(shared.value.insults)
        for batch in batches:
            for part in slabs(batch.column(1)):
                rows, clauses, values = batch[part], [], []
                for value in rows.column(1):
                    words = TOKEN.findall((value.as_py() or "").lower())
                    found = read_clauses(words, symbols)
                    clauses.append([{"word": w, "kind": k, "weight": x} for w, (k, x) in found.items()])
                    values.append(features(words, found) @ shared.value.weights)
                scores = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores, pa.float64()), pa.array(clauses, pa.list_(clause))], ["key", "score", "clauses"])

    shape = f"key {kind}, score double, clauses array<struct<word: string, kind: string, weight: double>>"
    return docs.select(key, text).mapInArrow(scored, shape).withColumnRenamed("key", key)


def held_out(key: Column) -> Column:
    """A third of all keys, whose labels no model sees."""
    return F.crc32(key.cast("string")) % 3 == 1


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, by a model that learns from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = train(docs.join(labels.where(~held_out(F.col("doc_id"))), "doc_id"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "clauses")
