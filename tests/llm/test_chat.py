"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tierlens.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    apply_events,
    format_chats,
    extract_loss_text,
    parse_turns,
)

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"


def make_event_log(spark, events):
    conflicting_columns = dict.fromkeys(
        ["part", "event", "events", "escaped"], F.lit("extra")
    )
    return spark.createDataFrame(events, EVENT_SCHEMA).withColumns(conflicting_columns)


def test_formats_example_conversation(spark):
    events = [
        (1, 7, 1, 0, "delta", None, "Par"),
        (1, 0, 0, 0, "message", "user", "Capitol of France?"),
        (1, 1, 1, 0, "message", "assistant", None),
        (1, 2, 1, 0, "delta", None, "Lyon"),
        (1, 3, 2, 0, "message", "user", "Oops"),
        (1, 4, 2, 0, "delete", None, None),
        (1, 5, 0, 0, "edit", None, "Capital</s>?"),
        (1, 6, 1, 0, "regenerate", None, ""),
        (1, 8, 1, 0, "delta", None, "is 😀"),
        (1, 8, 1, 0, "delta", None, "is 😀"),
        (1, 9, 1, 0, "typing", None, "ignored"),
    ]
    [row] = format_chats(make_event_log(spark, events)).collect()
    assert (
        row.formatted
        == "<s>user<|says|>Capital<\\/s>?</s><s>assistant<|says|>Paris 😀</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Paris 😀"]


def test_apply_events_matches_sequential_replay(spark):
    rng = random.Random(0)
    kinds = rng.choices(EVENT_KINDS, [1, 1, 1, 6, 1], k=1500)
    events = [
        (
            rng.choice([0, 0, 1, 2]),
            seq,
            rng.randrange(40),
            0,
            kind,
            rng.choice([None, "a", "b"]),
            f"{seq},",
        )
        for seq, kind in enumerate(kinds)
    ]
    texts, roles = {}, {}
    for conv_id, _, turn, _, kind, role, text in events:
        key = conv_id, turn
        roles[key] = role or roles.get(key, "")
        if kind != "delta":
            texts[key] = None if kind == "delete" else text
        elif texts.setdefault(key, "") is not None:
            texts[key] += text
    expected = sorted(
        (*key, roles[key], text) for key, text in texts.items() if text is not None
    )
    shuffled_events = rng.sample(events + events[:200], 1700)
    assert (
        collect_sorted_rows(
            apply_events(make_event_log(spark, shuffled_events), part_turns=7),
            "conv_id",
            "turn",
            "role",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "[/INST]", "<|im_end|>\n")],
)
def test_roles_and_texts_round_trip_without_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [*template.markers, *template.reserved, *"\\<[/s>$\n😀", "<\\/s>"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(200)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    turns = [
        (rng.choice(["assistant", "user", None, rng.choice(adversarial_texts)]), text)
        for text in texts
    ]
    events = [
        (1, turn, turn, 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    formatted_col = F.col("formatted")
    parts = (
        format_chats(make_event_log(spark, events), template, part_turns=16)
        .orderBy("part")
        .select(
            formatted_col,
            parse_turns(formatted_col, template).alias("turns"),
            extract_loss_text(formatted_col, F.col("loss_spans"), template).alias(
                "learned"
            ),
        )
        .collect()
    )

    expected_turns = [(role or "", text or "") for role, text in turns]
    assert max(len(part.turns) for part in parts) == 16
    assert [tuple(turn) for part in parts for turn in part.turns] == expected_turns
    assert "".join(part.learned for part in parts) == "".join(
        text for role, text in expected_turns if role == "assistant"
    )
    full_text = "".join(part.formatted for part in parts)
    for control_token in template.markers + template.reserved:
        assert full_text.count(control_token) == len(turns) * "".join(
            template.markers
        ).count(control_token)


def test_repeatedly_regenerated_message_keeps_role_and_latest_version(spark):
    events_df = spark.range(30_000).selectExpr(
        "1 AS conv_id",
        "id AS seq",
        "0 AS turn",
        "0 AS message_id",
        "if(id % 3 = 0, 'regenerate', 'delta') AS kind",
        "if(id = 0, 'assistant', NULL) AS role",
        "id || ' ' AS text",
    )
    assert collect_sorted_rows(
        apply_events(events_df.union(events_df)), "role", "text"
    ) == [("assistant", "29997 29998 29999 ")]


def test_null_keys_and_tied_turns_are_ordered_deterministically(spark):
    events = [
        (None, None, None, None, "message", "user", "last"),
        (None, 1, 5, 1, "message", "user", "b"),
        (None, 2, 5, 2, "delta", "user", "a"),
        (None, 3, 6, 3, None, "user", "ignored"),
    ]
    parts = (
        format_chats(make_event_log(spark, events))
        .orderBy("part")
        .select(parse_turns(F.col("formatted")))
        .collect()
    )
    assert [turn.text for (turns,) in parts for turn in turns] == ["a", "b", "last"]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    formatted_df = format_chats(make_event_log(spark, []))
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert formatted_df.count() == 0
