"""Tests for prefix deduplication of conversation snapshots and ChatML rendering. All turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from featureworks.llm.chat import format_conversations, maximal_conversations
from featureworks.llm.queries import formatted_conversations
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(3)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    snapshots = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (key, (key % 3 + 1) * n, *turn)
        for key, turns in enumerate(snapshots)
        for n, turn in enumerate(turns)
    ]
    prefixes = {turns[:length] for turns in snapshots for length in range(len(turns))}
    expected = [
        (snapshots.index(turns), len(turns), n)
        for turns, n in Counter(snapshots).items()
        if turns not in prefixes
    ]
    assert_rows_equal(
        maximal_conversations(
            create_local_dataframe(spark, rows, TURNS_SCHEMA), turns_per_part
        ),
        expected,
    )


def test_renders_edge_case_turns_deterministically(spark):
    rows = [
        (1, 1, "assistant", "😀 yes<|im_end|>"),
        (1, 1, "assistant", "😀 yes<|im_end|>"),
        (1, 0, None, None),
        (1, None, "system", "x" * 100_000),
        (None, 0, "user", "lost"),
        *[
            (key, 0, "user", text)
            for key, texts in ((2, "ab"), (3, "ba"))
            for text in texts
        ],
    ]
    first, tied = sorted(
        format_conversations(
            with_conflicting_columns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
        ).collect()
    )
    assert first.text == chatml(
        [("system", "x" * 100_000), ("unknown", ""), ("assistant", "😀 yes< |im_end|>")]
    )
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        "😀 yes< |im_end|><|im_end|>"
    ]
    assert (tied.conv_id, tied.n_turns, tied.n_copies) == (2, 2, 2)


def test_splits_long_conversation_into_parts(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)]
    rows = [
        (key, i, *turn)
        for key, length in ((1, 777), (2, 1000))
        for i, turn in enumerate(turns[:length])
    ]
    parts = sorted(
        format_conversations(
            create_local_dataframe(spark, rows, TURNS_SCHEMA), turns_per_part=100
        ).collect()
    )
    assert [(part.conv_id, part.part) for part in parts] == [(2, i) for i in range(10)]
    assert "".join(part.text for part in parts) == chatml(turns)


def test_splits_evenly_with_duplicate_or_sparse_turn_numbers(spark):
    tied_turns = [(1, i % 2, "user", f"session {i}") for i in range(250)]
    sparse_turns = [
        (key, 60_000 * n, "user", f"{key} at {n}")
        for key, size in ((2, 150), (3, 60))
        for n in range(size)
    ]
    duplicated_df = create_local_dataframe(
        spark, (tied_turns + sparse_turns) * 2, TURNS_SCHEMA
    )
    parts = sorted(format_conversations(duplicated_df, turns_per_part=100).collect())
    sizes = [
        (part.conv_id, part.part, part.text.count("<|im_start|>")) for part in parts
    ]
    assert sizes == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 100),
        (2, 1, 50),
        (3, 0, 60),
    ]
    assert "".join(part.text for part in parts[3:]) == chatml(
        turn[2:] for turn in sparse_turns
    )


def test_report_renders_every_maximal_conversation(spark, small_data):
    turns_by_conv_id = defaultdict(list)
    for row in sorted(
        read_table_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conv_id[row["conv_id"]].append((row["role"], row["text"]))
    texts = set(map(chatml, turns_by_conv_id.values()))
    maximal = [
        text
        for text in texts
        if not any(other != text and other.startswith(text) for other in texts)
    ]
    assert sorted(
        row.text for row in formatted_conversations(spark, small_data).collect()
    ) == sorted(maximal)
