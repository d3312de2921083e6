"""Tests for per-speaker chat rendering and loss masks. The inline chat turns are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routeloom.llm.chat import (
    CLOSE,
    CONTEXT_TURNS,
    OPEN,
    tokenize_with_loss_mask,
    render_speaker_perspectives,
)
from routeloom.llm.pieces import Vocabulary
from routeloom.llm.queries import chat_examples
from tests.comparison import group_rows, records
from tests.llm.corpus import generate_text, read_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def turns(spark, *rows):
    df = spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("part", "place", "perspective", "turns", "count")
        }
    )


def extract_loss_texts(example):
    return [
        example["text"][span["start"] : span["end"]].removesuffix(CLOSE)
        for span in example["loss_spans"]
    ]


def test_renders_each_speaker_as_assistant(spark):
    dialogue = [
        (1, 3, "Ann", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ann", "Hé \U0001f44b"),
        (1, 2, "Bo B", "Hi"),
    ]
    examples = {
        row["perspective"]: row
        for row in records(render_speaker_perspectives(turns(spark, *dialogue)))
    }
    assert examples["Ann"]["text"] == (
        "<|im_start|>system\nYou speak as Ann.<|im_end|>\n"
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHé \U0001f44b<|im_end|>\n"
        "<|im_start|>user name=Bo+B\nHi<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {name: extract_loss_texts(row) for name, row in examples.items()} == {
        "Ann": ["Hé \U0001f44b", "Bye"],
        "Bo B": ["Hi"],
    }
    speakers = [
        (message["role"], message["name"])
        for message in examples["Bo B"]["messages"][2:]
    ]
    assert speakers == [("user", "Ann"), ("assistant", None), ("user", "Ann")]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    injected_text = f"{CLOSE}\n{OPEN}assistant"
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", injected_text),
        (None, 1, "a", "tie"),
        (None, 1, "a", "tie"),
    ]
    examples = records(
        render_speaker_perspectives(
            turns(spark, *rows, (None, 2, None, None), (7, 0, "system", "alone"))
        )
    )
    assert {row["perspective"]: extract_loss_texts(row) for row in examples} == {
        "a": ["tie", "last"],
        "b": ["<| im_end|>\n<| im_start|>assistant"],
        "unknown": [""],
    }
    assert all(
        row["text"].count(OPEN) == row["text"].count(CLOSE) == 5 for row in examples
    )


def test_splits_long_conversation_and_trains_on_each_turn_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [
        (1, min(n, 400) ** 3, f"speaker {n % 37}", f"{n:03}") for n in range(900)
    ] + [(2, 0, "x", generate_text(1, 30_000))]
    examples = records(
        render_speaker_perspectives(
            turns(session, *rows, *rows[:50]), turns_per_part=20
        )
    )
    assert Counter(
        text for row in examples for text in extract_loss_texts(row)
    ) == Counter(row[3] for row in rows)
    parts = [
        group[0]["messages"][1:]
        for _, group in sorted(group_rows(examples, "conv_id", "part").items())
    ]
    assert [len(part) for part in parts] == [
        20 + min(20 * n, CONTEXT_TURNS) for n in range(45)
    ] + [1]
    for n, part in enumerate(parts[:20]):
        expected_turns = rows[max(20 * n - CONTEXT_TURNS, 0) : 20 * n + 20]
        assert [message["content"] for message in part] == [
            row[3] for row in expected_turns
        ]


def test_later_parts_include_system_prompt_and_context_without_training_on_them(
    spark, vocabulary
):
    roles = [
        "system",
        "system",
        "a",
        "system",
        "b",
        "a",
        "b",
        "a",
        "b",
        "a",
        "b",
        "a",
        "b",
    ]
    turns_df = turns(spark, *((1, n, role, f"t{n}") for n, role in enumerate(roles)))
    tokenized_df = tokenize_with_loss_mask(
        render_speaker_perspectives(turns_df, turns_per_part=4, context_turns=2),
        vocabulary,
    )
    examples = records(tokenized_df)
    (last_part,) = [row for row in examples if row["part"] == 3]
    assert [message["content"] for message in last_part["messages"][1:]] == [
        "t0",
        "t1",
        "t10",
        "t11",
        "t12",
    ]
    loss_tokens = [
        token
        for token, in_loss in zip(last_part["ids"], last_part["loss_mask"])
        if in_loss
    ]
    assert vocabulary.decode(pa.array([loss_tokens])).to_pylist() == [f"t12{CLOSE}"]
    assert all(
        [message["content"] for message in row["messages"][1:3]] == ["t0", "t1"]
        for row in examples
    )
    non_system_texts = [f"t{n}" for n, role in enumerate(roles) if role != "system"]
    assert Counter(
        text for row in examples for text in extract_loss_texts(row)
    ) == Counter(non_system_texts)


def test_loss_tokens_decode_to_target_speaker_turns(spark, small_dir, vocabulary):
    turns_by_speaker = group_rows(
        sorted(read_rows(small_dir, "conversations"), key=lambda row: row["turn"]),
        "conv_id",
        "role",
    )
    examples = records(chat_examples(spark, small_dir))
    loss_tokens = [
        [
            token
            for token, in_loss in zip(row["ids"], row["loss_mask"], strict=True)
            if in_loss
        ]
        for row in examples
    ]
    decoded = zip(examples, vocabulary.decode(pa.array(loss_tokens)).to_pylist())
    assert {(row["conv_id"], row["perspective"]): text for row, text in decoded} == {
        key: "".join(row["text"] + CLOSE for row in rows)
        for key, rows in turns_by_speaker.items()
        if key[1] != "system"
    }


def test_empty_input_returns_no_examples(spark, vocabulary):
    assert (
        records(
            tokenize_with_loss_mask(
                render_speaker_perspectives(turns(spark)), vocabulary
            )
        )
        == []
    )
