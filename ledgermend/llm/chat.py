"""Convert chat logs to training text by merging events into messages and rendering them.

An event has `conv_id`, `turn` (the message it applies to), `seq`, `kind`, `role` and `text`.
A `delta` appends its text. A `message`, `edit` or `regenerate` resets the message to its text,
and a `delete` removes the message until one of those follows.

Merging consecutive events yields another event, so events are pre-aggregated in blocks and the
blocks are then merged. No task needs all events of a message or all messages of a conversation. A
log that is already partitioned by conversation is not shuffled again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    equal_null,
    floor,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from ledgermend.llm.arrays import let, runs
from ledgermend.llm.corpus import null_to_empty
from ledgermend.operators.ordering import OrderedGroups, sum_before

EVENT_KINDS = MESSAGE, DELTA, EDIT, REGENERATE, DELETE = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Longer conversations are rendered in multiple parts, which concatenate to the full text.
TURNS_PER_PART = 256

_EVENTS_PER_BLOCK = 4096


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render events as rows of `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    Each turn is `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Loss spans
    (`start`, `end`: code points, end exclusive) cover the assistant's texts. Roles and texts are
    escaped so they can't be mistaken for special tokens, and `parse_turns` recovers the originals.

    Events are deduplicated and ordered by `seq`, nulls first. On ties, resets sort before deltas,
    with role and text as further tiebreakers. Null text is treated as empty. A message takes its
    last non-null role, or an empty one. A null `conv_id` or `turn` is a regular key that sorts
    first. Unknown event kinds and extra columns are ignored, and empty input yields no rows. A part
    whose messages were all deleted has empty text.
    """
    event = struct(
        "seq",
        (col("kind") == DELTA).alias("appends"),
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )
    blocks = (
        events.where(col("kind").isin(*EVENT_KINDS))
        .groupBy("conv_id", "turn", floor(col("seq") / _EVENTS_PER_BLOCK))
        .agg(_merge_events(collect_set(event)).alias("event"))
    )
    parts = blocks.groupBy("conv_id", floor(col("turn") / turns_per_part).alias("part"))
    sorted_blocks = sort_array(collect_list(struct("turn", "event")))
    blocks_by_turn = runs(
        sorted_blocks, lambda left, right: ~equal_null(left["turn"], right["turn"])
    )
    messages = transform(
        blocks_by_turn, lambda turn_blocks: _merge_events(turn_blocks["event"])
    )
    active_messages = F.filter(messages, lambda message: message["kind"] != DELETE)
    texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    return parts.agg(transform(active_messages, _render_turn).alias("turns")).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(texts, "").alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (`conv_id`, `turn`, `role`, `text`) to a `message` event.

    Turns are renumbered from 0, so duplicate rows and rows that share a turn are all kept. They are
    ordered by turn (nulls last), then by role and text.
    """
    keyed = turns.select(
        "conv_id",
        struct("conv_id").alias("boxed_id"),
        struct(isnull("turn").alias("last"), "turn").alias("place"),
        "role",
        "text",
        spark_partition_id().alias("origin"),
    )
    # The group key must be non-null. Prefer plain `conv_id` so later steps reuse the partitioning.
    group_key = "conv_id" if turns.where(isnull("conv_id")).isEmpty() else "boxed_id"
    ordered = OrderedGroups.of(keyed, [group_key], ["place", "role", "text", "origin"])
    return ordered.annotate(turn=sum_before(lit(1))).rows.select(
        "conv_id",
        "turn",
        lit(0).alias("seq"),
        lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def escape(text: Column) -> Column:
    """Escape special tokens by adding a backslash to each `<`, zero or more backslashes, `|` match."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(rendered: Column | str) -> Column:
    """Parse a rendered conversation into the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(turn, "\n", 2)
        role = replace(unescape(role_and_text[0]), lit("%0A"), lit("\n"))
        role = replace(role, lit("%25"), lit("%"))
        return struct(role.alias("role"), unescape(role_and_text[1]).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(rendered, lit(pattern)), parse_turn)


def extract_trained_texts(rendered: Column | str, loss_spans: Column | str) -> Column:
    """Extract and unescape the text covered by each loss span."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(rendered, span["start"] + 1, span["end"] - span["start"])
        )

    return transform(loss_spans, extract_span)


def _merge_events(events: Column) -> Column:
    """Merge events into a single event equivalent to applying them in order."""

    def merge_sorted(sorted_events: Column) -> Column:
        reset_indices = transform(
            sorted_events, lambda event, i: when(~event["appends"], i)
        )
        last_reset = zeroifnull(array_max(reset_indices))
        return let(
            F.slice(sorted_events, last_reset + 1, size(sorted_events)),
            lambda active_events: struct(
                active_events[0]["seq"].alias("seq"),
                active_events[0]["appends"].alias("appends"),
                active_events[0]["kind"].alias("kind"),
                try_element_at(array_compact(sorted_events["role"]), lit(-1)).alias(
                    "role"
                ),
                array_join(active_events["text"], "").alias("text"),
            ),
        )

    return let(sort_array(events), merge_sorted)


def _render_turn(message: Column) -> Column:
    # The first newline terminates the role, so newlines within it are percent-encoded.
    role = replace(null_to_empty(message["role"]), lit("%"), lit("%25"))
    role = escape(replace(role, lit("\n"), lit("%0A")))
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("head"),
        escape(message["text"]).alias("body"),
        equal_null(message["role"], lit(TRAINED_ROLE)).alias("is_trained"),
    )


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], appended).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial_state, accumulate_spans)["spans"]
