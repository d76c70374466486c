"""Test chat window formatting, token budgets and lossless round trips on synthetic turns."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfgraph.llm import chat_template
from shelfgraph.llm.chat import (
    TokenBudget,
    compute_conversation_digests,
    format_windows,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_dicts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_edge_case_turns():
    rng = random.Random(0)
    near_misses = ["&amp;", "&lt;", "#91;", "/s>", "INST]"]
    parts = [*chat_template.CONTROL_STRINGS, *"<[&\\$\n 😀a", *near_misses]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", "[/ROLE]&lt;"]
    rows = [(conv_id, -1, "system", "be brief") for conv_id in range(0, 30, 2)]
    for conv_id in [None, *range(1, 30)]:
        for turn in range(400 if conv_id == 2 else rng.randint(1, 12)):
            text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
            rows.append((conv_id, turn, rng.choice(roles), text))
    rows += [(3, None, "assistant", None), (3, 0, "user", "tie"), rows[-1]]
    return [
        *rows,
        (4, 2, "assistant", "long " * 40_000),
        (5, -1, "system", "wordy " * 100),
    ]


def test_windows_match_hand_computed_example(spark):
    messages = zip(
        ["system", *["user", "assistant"] * 2], ["S", "aaaa", "bb", "c", "</s>"]
    )
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    windows = format_windows(
        table(spark, rows, TURNS_SCHEMA), TokenBudget(17, 2, 4), F.length
    )
    first = "<s>[SYS]S[/SYS][INST]aaaa[/INST][REPLY]bb</s>[INST]c[/INST]"
    second = "<s>[SYS]S[/SYS][INST]c[/INST][REPLY]&lt;/s></s>"
    assert_same_rows(
        windows,
        [
            (1, 0, first, [(39, 2)], 0, 17, False),
            (1, 4, second, [(36, 7)], 2, 13, False),
        ],
    )


def test_windows_respect_budget_and_round_trip_each_turn_once(spark, strained):
    rows = make_edge_case_turns()
    budget = TokenBudget(tokens=160, history_turns=3, history_tokens=50)
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "place", "tokens", "system"
    )
    windows = format_windows(turns, budget, F.length).cache()

    conversations = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        conversations[conv_id].append({"role": role or "", "text": text or ""})
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in messages)
        target = "".join(
            turn["text"] for turn in messages if turn["role"] == "assistant"
        )
        expected.append(
            (conv_id, len(messages), sha256(transcript), len(target), sha256(target))
        )
    assert_same_rows(
        compute_conversation_digests(windows).drop("formatted_chars", "n_windows"),
        expected,
    )

    parsed = to_dicts(
        windows.withColumn("turns", chat_template.parse_turns(F.col("text")))
    )
    for window in parsed:
        conversation = conversations[window["conv_id"]]
        first_turn = window["first_turn"]
        n_repeated = window["n_repeated"]
        system = conversation[:1] if conversation[0]["role"] == "system" else []
        history = window["turns"][len(system) : n_repeated]
        assert window["turns"][: len(system)] == system
        assert (
            history == conversation[first_turn - len(history) : first_turn]
            and len(history) <= 3
        )
        assert sum(len(turn["text"]) + 2 for turn in history) <= 50
        assert window["n_tokens"] == 1 + sum(
            len(turn["text"]) + 2 for turn in window["turns"]
        )
        assert window["over_budget"] == (window["n_tokens"] > 160)
        assert not window["over_budget"] or len(window["turns"]) == len(system) + 1
    assert any(window["n_repeated"] > 2 for window in parsed)
    windows.unpersist()


def test_empty_input(spark):
    assert compute_conversation_digests(
        format_windows(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
