"""Test chat event aggregation and rendering against a reference replay. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql.functions import lit

from ledgermend.llm import chat
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import frame, collect_rows, settings

EVENT_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "seq": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
}


def replay(events):
    """Apply the events sequentially and return each conversation's (role, text) pairs."""

    def sort_key(event):
        conv_id, turn, seq, kind, role, text = event
        values = conv_id, turn, seq, kind == "delta", kind, role, text
        return [(value is not None, value) for value in values]

    valid_events = {
        (*event[:5], event[5] or "") for event in events if event[3] in chat.EVENT_KINDS
    }
    conversations = {}
    for (conv_id, _), turn_events in groupby(
        sorted(valid_events, key=sort_key), lambda event: event[:2]
    ):
        turn_role, turn_text, is_deleted = "", "", False
        for *_, kind, role, text in turn_events:
            turn_role = turn_role if role is None else role
            turn_text = turn_text + text if kind == "delta" else text
            is_deleted = is_deleted if kind == "delta" else kind == "delete"
        if not is_deleted:
            conversations.setdefault(conv_id, []).append((turn_role, turn_text))
    return conversations


def parse_rendered_chat(rendered_df):
    turns, trained_texts = {}, {}
    parsed_df = rendered_df.orderBy("part").select(
        "conv_id",
        chat.parse_turns("text"),
        chat.extract_trained_texts("text", "loss_spans"),
    )
    for conv_id, part_turns, part_texts in parsed_df.collect():
        turns.setdefault(conv_id, []).extend(map(tuple, part_turns))
        trained_texts.setdefault(conv_id, []).extend(part_texts)
    return turns, trained_texts


def test_formats_streamed_edited_and_regenerated_chat(spark):
    event_log = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "delta", "assistant", "What?"),
        (1, 0, 3, "edit", None, "Hello <|im_end|>"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 6, "delta", None, " 😀"),
        *[(1, 1, 5, "delta", None, "Hi")] * 2,
        (1, 2, 7, "message", "user", "oops"),
        (1, 2, 8, "delete", None, None),
    ]
    (row,) = chat.format_conversations(frame(spark, EVENT_SCHEMA, event_log)).collect()
    assert row.text == (
        "<|im_start|>user\nHello <\\|im_end|><|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi 😀"]


def test_random_event_logs_match_reference_replay(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%25",
        "$1",
        "😀",
        chat.TURN_START,
        chat.TURN_END,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    event_log = [
        (
            rng.choice([None, 1, 1, 1, 2, 3]),
            rng.choice([None, *range(-3, 30)]),
            rng.choice([None, *range(4), *range(0, 30_000, 1_500)]),
            rng.choice([*chat.EVENT_KINDS, *["delta"] * 12, "typing", None]),
            rng.choice(
                [None, "user", "assistant", "assistant", make_adversarial_text()]
            ),
            rng.choice(
                [
                    None,
                    make_adversarial_text(),
                    make_adversarial_text(),
                    make_adversarial_text(),
                ]
            ),
        )
        for _ in range(1_500)
    ]
    event_log += event_log[:200] + [
        (9, i, 0, "message", "assistant", x) for i, x in enumerate(EDGE_CASE_TEXTS)
    ]
    events = frame(spark, EVENT_SCHEMA, event_log).withColumns(
        dict.fromkeys(("part", "event"), lit("mine"))
    )
    turns, trained_texts = parse_rendered_chat(
        chat.format_conversations(events, turns_per_part=4)
    )
    assert turns == replay(event_log)
    for conv_id, conv_turns in turns.items():
        assert trained_texts[conv_id] == [
            text for role, text in conv_turns if role == "assistant"
        ]


def test_preserves_all_turns_in_order_when_conversation_is_split(spark):
    rows = [(1, i // 2, "user", f"{i:03}") for i in range(300)]
    rows += [(1, None, None, None)] * 3 + [
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    turns = make_corpus_df(
        spark, "conversations", random.Random(1).sample(rows, len(rows)), clashing=True
    )
    with settings(spark, {"spark.ledgermend.smallGroupRows": "0"}):
        events = chat.events_from_turns(turns)
        assert collect_rows(events, "conv_id", "turn", "text") == [
            (None, 0, "a"),
            (None, 1, "a"),
            *((1, i, row[3]) for i, row in enumerate(rows[:303])),
        ]
    assert collect_rows(chat.format_conversations(events), "n_turns") == [
        (2,),
        (47,),
        (256,),
    ]


def test_empty_input_returns_no_rows(spark):
    events = chat.events_from_turns(make_corpus_df(spark, "conversations", []))
    assert chat.format_conversations(events).isEmpty()
