"""Personal data in texts, and the words that give it away, by Spark expressions only.

Patterns find e-mail and IP addresses, card and phone numbers. Other words of the same
text can tell whose they are even when they are gone. How much a word tells about one such
entity follows from the corpus: the pointwise mutual information of both, as a share
of the information in the entity itself. Words above a threshold are removed, or
generalised if texts without the entity use them too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.sources.shared import stored

#: What each kind looks like. The loops give nothing back and start only where a run
#: of their characters starts, so long runs cost no more than their length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ \-]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9\-]+[0-9]",
}
#: A text without a match of this has none of the kind's.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = [*PATTERNS, "term"]
WORD = r"[\p{L}\p{N}]+"
#: Texts with a word that are added, with the entity as often as in all texts, to smooth what few texts show.
PRIOR = 0.5
#: Share of an entity's information from which on a word discloses it.
DISCLOSES = 0.9
SPAN = "struct<start:int,kind:int,stop:int,value:string>"
SPANS = f"array<{SPAN}>"
#: Items that a running fold takes at a time, so that it never copies a long array for each item.
SOME = 200


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _passes(kind, s["value"]))


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        byte = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{byte}(?:\.{byte}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        def weighed(i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
            return F.when(i % 2 == 0, double).otherwise(digit)

        total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` makes of each item, in order; from a place and an item it gives the next place and a ``kind``."""

    def add(done: Column, item: Column) -> Column:
        at, out = step(done["at"], item)
        return F.struct(at.alias("at"), F.concat(done["out"], F.array(out)).alias("out"))

    def add_some(done: Column, some: Column) -> Column:
        part = F.aggregate(some, F.struct(done["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out")), add)
        return _with(part, lambda p: F.struct(p["at"].alias("at"), F.concat(done["parts"], F.array(p["out"])).alias("parts")))

    def fold(whole: Column) -> Column:
        firsts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(SOME))).otherwise(F.array().cast("array<int>"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("parts"))
        return F.aggregate(F.transform(firsts, lambda i: F.slice(whole, i, SOME)), start, add_some, lambda done: F.flatten(done["parts"]))

    return _with(items, fold)


def _found(text: Column, pattern: Column, kind: int) -> Column:
    """Spans of all matches, left to right: the texts between matches tell where they are."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    # The text after the last match has no value.
    matches = F.filter(F.arrays_zip(between.alias("gap"), values.alias("value")), lambda m: m["value"].isNotNull())

    def span(at: Column, match: Column) -> tuple[Column, Column]:
        start, value = at + match["gap"], match["value"]
        stop = start + F.length(value)
        return stop, F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), value.alias("value"))

    return _running(matches, span, SPAN)


def base_spans(text: Column) -> Column:
    """Spans (``start``, ``kind`` by its place in ``KINDS``, ``stop``, ``value``) in code points, sorted."""
    parts = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike(r"[0-9](?:[ \-]?[0-9]){13}")
        spans = _valid(_found(text, F.lit(pattern), number), kind)
        parts.append(F.when(hint, spans).otherwise(F.array().cast(SPANS)))
    return F.sort_array(F.concat(*parts))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _discloses(n_both: Column, n_word: Column, n_entity: Column, total: int) -> Column:
    """Whether a word discloses an entity, from the numbers of texts that have both, the word, and the entity."""
    usual = n_entity / F.lit(total)
    given = (n_both + PRIOR * usual) / (n_word + PRIOR)
    return F.log2(given / usual) >= -DISCLOSES * F.log2(usual)


def disclosing_words(texts: DataFrame) -> DataFrame:
    """``removed`` and ``generalised`` words by ``_row``, for texts with words that disclose one of their entities.

    ``texts`` has ``_row``, ``text`` and its ``base`` spans. An entity in every text has
    no information to disclose.
    """
    total = max(texts.count(), 1)
    words = F.explode(_words(F.col("text"))).alias("word")
    holders = texts.where(F.size("base") > 0)
    named = F.array_distinct(F.transform("base", lambda s: F.concat_ws(":", s["kind"], s["value"])))
    members = holders.select("_row", F.explode(named).alias("entity"))
    # Entities of the same texts are disclosed by the same words, so they are looked at once.
    groups = members.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("_row")).alias("group"))
    groups = members.join(groups.where(F.col("n_entity") < total), "entity").select("_row", "group", "n_entity").distinct()
    groups = stored(groups, "entity-groups")
    most = groups.agg(F.max("n_entity")).first()[0] or 1

    # A word is in at most all texts of an entity; words too frequent to disclose it even then are left out early.
    uses = texts.select(words).groupBy("word").agg(F.count("*").alias("n_word"))
    uses = uses.where(_discloses(F.lit(most), F.col("n_word"), F.lit(most), total))
    pairs = holders.select("_row", words).join(uses, "word").join(groups, "_row")
    pairs = stored(pairs.where(_discloses(F.col("n_entity"), F.col("n_word"), F.col("n_entity"), total)), "entity-words")
    both = pairs.groupBy("group", "n_entity", "word", "n_word").agg(F.count("*").alias("n_both"))
    telling = both.where(_discloses(F.col("n_both"), F.col("n_word"), F.col("n_entity"), total))
    telling = telling.select("group", "n_entity", "word", (F.col("n_word") <= F.col("n_both")).alias("only"))
    found = pairs.join(telling, ["group", "n_entity", "word"]).groupBy("_row", "word").agg(F.max("only").alias("only"))
    return found.groupBy("_row").agg(
        F.collect_list(F.when(F.col("only"), F.col("word"))).alias("removed"),
        F.collect_list(F.when(~F.col("only"), F.col("word"))).alias("generalised"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``base`` spans and ``terms``, those of disclosing words.

    Null texts have no spans. Repeated rows are treated alike, and an empty table
    gives an empty one.
    """
    whole = F.coalesce(text, F.lit(""))
    based = stored(docs.withColumn("base", base_spans(whole)).withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    telling = disclosing_words(based.select("_row", whole.alias("text"), "base"))
    none = F.array().cast(SPANS)

    def places(words: str, label: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        spans = F.transform(_found(F.col(text), pattern, KINDS.index("term")), lambda s: s.withField("value", F.lit(label)))
        return F.when(F.size(words) > 0, spans).otherwise(none)

    terms = F.concat(places("removed", ""), places("generalised", "<TERM>"))
    apart = F.filter(terms, lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    held = based.where(F.size("base") > 0).join(telling, "_row", "left").withColumn("terms", F.coalesce(F.sort_array(apart), none))
    columns = [*docs.columns, "base", "terms"]
    return based.where(F.size("base") == 0).withColumn("terms", none).select(*columns).union(held.select(*columns))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span's kind in its place; of spans that overlap, the first one's."""

    def add(done: Column, span: Column) -> Column:
        kind = F.concat(F.lit("<"), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)), F.lit(">"))
        label = F.when(span["kind"] == KINDS.index("term"), span["value"]).otherwise(kind)
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["stop"]).alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(span["stop"].alias("at"), F.concat(done["parts"], F.array(kept, label)).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def find_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data of every document: counts by kind, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("base", "terms"))).alias("spans"),
    )
