"""Chat transcripts as training text with a loss mask, by Spark expressions only.

A conversation is formatted as one text::

    <|im_start|>user
    first question<|im_sep|>second question<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Adjacent turns of one role share a message, and ``<|im_sep|>`` stands between them.
Control strings inside texts are escaped: ``<|`` becomes ``<\\|``, and a text that
already holds such an escape gets one more backslash, so unescaping gives it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LINE_BREAK = "<|br|>"
#: Turns that one task sorts and merges together; a longer conversation has several such runs.
RUN = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merged(turns: Column) -> Column:
    """Messages of sorted turns: a turn joins the last message if that has its role."""
    message = "array<struct<role:string,texts:array<string>>>"

    def add(done: Column, turn: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        same = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))))
        )

    return F.aggregate(turns, F.array().cast(message), add)


def format_conversations(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, whose texts in a row are its text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Each segment tells in ``loss`` whether a model is trained on it, which
    holds for the turns of ``target_role`` alone, without the marks around them.

    Turns are ordered by ``turn`` (null first), then by role and text; repeated rows
    are turns of their own. A null role or text counts as empty, and rows without a
    ``conv_id`` form one conversation. An empty table gives no rows.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK))
    rows = turns.select(
        "conv_id",
        F.floor(F.col("turn") / RUN).alias("run"),
        F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"),
    )
    runs = rows.groupBy("conv_id", "run").agg(_merged(F.sort_array(F.collect_list("t"))).alias("messages"))
    whole = runs.groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("run", "messages"))), lambda r: r["messages"])).alias("m")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def message(m: Column, i: Column) -> Column:
        before = F.try_element_at(F.col("m"), i.cast("int"))  # counts from one: the message before this one
        opening = F.concat(F.lit(START), m["role"], F.lit("\n"))
        lead = F.when(i == 0, opening).when(before["role"] == m["role"], F.lit(SEP)).otherwise(F.concat(F.lit(END), opening))
        return F.flatten(F.transform(m["texts"], lambda text, k: F.array(
            segment(F.when(k == 0, lead).otherwise(F.lit(SEP)), F.lit(False)),
            segment(text, m["role"] == target_role),
        )))

    end = F.array(segment(F.lit(END), F.lit(False)))
    return whole.select("conv_id", F.concat(F.flatten(F.transform("m", message)), end).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The text that a model is trained on, control strings restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text`` as they were."""

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message))
        back = unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n")))
        texts = F.split(F.replace(body, F.lit(END), F.lit("")), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(back.alias("role"), unescape(t).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and describe it by counts and digests."""
    text = format_conversations(turns).select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
    read = text.select("conv_id", "formatted", loss_text(F.col("segments")).alias("loss"), read_turns(F.col("formatted")).alias("t"))
    said = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("t").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
