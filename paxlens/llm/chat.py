"""From the event log of a chat service to training text, in built-in functions only.

An event has a ``conv_id``, the integer ``turn`` of the message that it concerns, a ``sequence``
number that orders it in time, a ``kind``, a ``role`` and a ``text``:

- ``create``, ``edit`` and ``regenerate`` start the message afresh with their text;
- ``delta`` appends streamed text;
- ``delete`` withdraws the message until it is started afresh.

A conversation is handled in *parts* of ``turns_per_part`` turns, so an endless one is spread over
many tasks. Folding and rendering share one shuffle, by conversation and part.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from paxlens.llm.text import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
RESET_EVENT_KINDS = ("create", "edit", "regenerate", "delete")
TURNS_PER_PART = 256

_PART_KEYS = ("conv_id", "part")


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and a following bar or backslash, so no ``<|`` is left."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """The final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    An event that was logged several times counts once, and one of an unknown or null kind not at
    all. Events with equal sequence numbers apply restarts first and then in the order of their
    content; a null number is the earliest. A null text is empty. A message has the role that its
    events named last, or an empty one. Null is a conversation and a turn like any other.
    """
    known = events.filter(col("kind").isin("delta", *RESET_EVENT_KINDS)).select(
        "conv_id",
        expr(f"bigint(turn) div {turns_per_part}").alias("part"),
        "turn",
        struct(
            "sequence",
            (col("kind") == "delta").alias("appends"),
            "kind",
            col("role").cast("string").alias("role"),
            text_or_empty().alias("text"),
        ).alias("event"),
    )
    in_order = Window.partitionBy(*_PART_KEYS).orderBy("turn", "event")
    logged = struct("turn", "event")
    revised = known.withColumns(
        {
            "is_repeat": logged.eqNullSafe(lag(logged).over(in_order)),
            "revision": count_if(~col("event.appends")).over(in_order),
        }
    )
    # Windows spill, so of a message's history only the events of its final text are gathered.
    message = Window.partitionBy(*_PART_KEYS, "turn")
    naming = when(col("event.role").isNotNull(), col("event").dropFields("text"))
    current = revised.withColumns(
        {
            "latest": F.max("revision").over(message),
            "role": F.max(naming).over(message)["role"],
        }
    ).filter("revision = latest AND NOT is_repeat")
    messages = current.groupBy(*_PART_KEYS, "turn", "role").agg(
        sort_array(collect_list("event")).alias("events")
    )
    return messages.filter(col("events")[0]["kind"] != "delete").select(
        *_PART_KEYS,
        "turn",
        coalesce("role", lit("")).alias("role"),
        array_join("events.text", "").alias("text"),
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` and ``part`` of folded messages: ``formatted`` and ``loss_spans``.

    A turn is the start mark, the percent-encoded role, a line break, the escaped text and the end
    mark; a null turn comes last. The parts of a conversation, in order, add up to its whole text.
    A loss span is the ``start`` and ``end`` of a text of ``trained_role``, in code points from 0.
    """
    turns = messages.select(
        *_PART_KEYS,
        "turn",
        (col("role") == trained_role).alias("trained"),
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head"),
        escape(col("text")).alias("body"),
    ).withColumn("rendered", concat("head", "body", lit(TURN_END)))
    in_order = Window.partitionBy(*_PART_KEYS).orderBy(asc_nulls_last("turn"))
    placed = turns.withColumn(
        "end", F.sum(length("rendered")).over(in_order) - len(TURN_END)
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    pieces = sort_array(collect_list(struct("end", "rendered")))
    return placed.groupBy(*_PART_KEYS).agg(
        array_join(pieces["rendered"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Fold an event log and render it; see the two steps for nulls, ties and repeats.

    Other columns are ignored. A conversation with no message left, like an empty log, has no row.
    """
    return render_messages(replay_events(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Read the ``role`` and ``text`` of every turn back from a formatted text."""

    def parse(turn: Column) -> Column:
        head_and_body = split(turn, "\n", 2)
        role = url_decode(substr(head_and_body[0], lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(head_and_body[1]).alias("text"))

    return transform(array_remove(split(formatted, re.escape(TURN_END)), ""), parse)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All that a model is trained to produce, unescaped and joined."""

    def cut(span: Column) -> Column:
        return unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, cut), "")
