"""From a chat service's event log to training texts with loss masks, in SQL functions alone.

A log has the columns ``conv_id``, ``turn`` (a message's place in its conversation, from 0),
``message_id``, ``seq`` (the order in which events happened), ``kind``, ``role`` and ``text``.

============== ====================================================
``kind``       What it does to its message
============== ====================================================
``message``    Starts it, with a first text that may be empty.
``delta``      Appends a streamed piece of text.
``edit``       Replaces the text.
``regenerate`` Discards the text, which later deltas stream anew.
``delete``     Removes it, unless it is started or edited again.
============== ====================================================

Conversations are handled in parts of a bounded number of turns, so that an endless one is neither
one task nor one row. The log is shuffled once, by part; folding and rendering reuse that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from tableferry.errors import InvalidArgument
from tableferry.operators.keys import join_null_safe
from tableferry.scratch import ScratchDirectory

EVENT_TYPES = ("message", "delta", "edit", "regenerate", "delete")

# The template's control strings. A turn is START, role, line break, text, END, line break.
START, END = "<|im_start|>", "<|im_end|>"


def replay_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """The final messages of a log: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events may come in any order. One that is delivered twice counts once, and one of a null or
    unknown kind is ignored. A null ``seq`` is the earliest, and ties go by kind, role and text.
    A null text is empty, and no text is cut. A message has the last role that an event of it names,
    else an empty one. Null is an id or a turn like any other. Other columns are not read, and an
    empty log gives no rows.
    """
    if turns_per_part < 1:
        raise InvalidArgument(f"a part needs a turn, not {turns_per_part}")
    event = struct("seq", "kind", "role", coalesce("text", lit("")).alias("text"))
    histories = (
        events.filter(col("kind").isin(*EVENT_TYPES))
        .select("conv_id", "turn", "message_id", event.alias("event"))
        .withColumn("part", floor(col("turn") / turns_per_part))
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("history"))
    )
    # Every event but a delta voids the text before it, so the fold can begin at the last of them.
    fresh_starts = transform(
        "history.kind", lambda kind, at: when(kind != "delta", at + 1)
    )
    last_start = coalesce(array_max(fresh_starts), lit(1))
    role = try_element_at(array_compact("history.role"), lit(-1))
    return (
        histories.withColumn("live", F.slice("history", last_start, size("history")))
        .filter(col("live")[0]["kind"] != "delete")
        .select(
            "conv_id",
            "part",
            "turn",
            coalesce(role, lit("")).alias("role"),
            array_join("live.text", "").alias("text"),
        )
    )


def render_conversations(
    messages: DataFrame, speaker: str = "assistant", learn_end: bool = False
) -> DataFrame:
    """Each ``conv_id`` and ``part`` as ``formatted`` text, with its ``loss_spans``.

    Messages go by turn, null last, then by role and text. A span has the ``start`` (from 0) and
    ``length``, in code points, of one text of ``speaker``; with ``learn_end``, also of the control
    string that ends it. Whatever looks like a control string in a text or role is escaped, so no
    message can forge a turn. Parts in ascending order, null last, add up to the conversation.
    """
    header = concat(lit(START), url_encode("role"), lit("\n"))
    earlier = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn = struct(
        (col("offset") + length(header)).alias("start"),
        (length("body") + learn_end * len(END)).cast("bigint").alias("length"),
        (col("role") == speaker).alias("is_learnt"),
        "rendered",
    )
    spans = transform(
        F.filter("turns", lambda each: each["is_learnt"]),
        lambda each: struct(
            each["start"].alias("start"), each["length"].alias("length")
        ),
    )
    return (
        messages.select("conv_id", "part", "turn", "role", "text")
        .withColumn("body", escape(col("text")))
        .withColumn("rendered", concat(header, "body", lit(f"{END}\n")))
        .withColumn("offset", zeroifnull(F.sum(length("rendered")).over(earlier)))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            array_join("turns.rendered", "").alias("formatted"),
            spans.alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|`` that have only backslashes between."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, as they were before."""

    def parse(turn: Column) -> Column:
        head_and_body = split(substr(turn, lit(len(START) + 1)), "\n", 2)
        return struct(
            url_decode(head_and_body[0]).alias("role"),
            unescape(head_and_body[1]).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{END}\E\n"), ""), parse)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def compute_audit_digests(rendered: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from the result of :func:`render` alone, to audit it.

    ``n_turns``; ``turns_sha256`` over role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` over all text under the mask; ``formatted_chars``. A SHA-256
    cannot be put together from parts. So the conversations that have several, and only those, are
    read a second time and gathered; this step alone needs each of them to fit into a row.
    """
    transcript = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    parts = rendered.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(transcript, "").alias("transcript"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "learnt"
        ),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    scratch = ScratchDirectory(rendered.sparkSession)
    by_part = scratch.stage(_compute_digests(parts)).rows
    long = scratch.stage(by_part.groupBy("conv_id").count().filter(col("count") > 1))
    if not long.count:
        return by_part
    whole = _merge_conversation_parts(
        join_null_safe(parts, long.rows, ["conv_id"], "left_semi")
    )
    return join_null_safe(by_part, long.rows, ["conv_id"], "left_anti").union(
        _compute_digests(whole)
    )


def _merge_conversation_parts(parts: DataFrame) -> DataFrame:
    texts = ("transcript", "learnt")
    in_order = sort_array(collect_list(struct(col("part").isNull(), "part", *texts)))
    return parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(array_join(in_order[name], "").alias(name) for name in texts),
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    return texts.select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("learnt").cast("bigint").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
