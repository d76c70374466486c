"""Format conversations as training windows that fit a token budget.

A window contains the system turn, some history, and a span of new turns. The budget remaining after
the first two is the *stride*, and each turn is assigned to the stride in which its cumulative token
count falls. A stride's first turn gets its own window if it would overflow the budget. Spans thus
depend only on prefix sums, which are computed in blocks, so no task holds more than one block or
window of a conversation. Everything is implemented with the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.llm import chat_template as template
from shelfgraph.llm.expressions import null_to_empty
from shelfgraph.operators import ordered
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize_with_metric

# A turn's opening and closing markers and a window's begin marker count as one token each.
_TURN_TOKENS = 2
_WINDOW_TOKENS = 1


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, and the maximum turns and tokens repeated as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def estimated_tokens(text: Column) -> Column:
    """Estimate subword tokens: one per run of up to four letters or other non-space character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as windows using `chat_template`.

    Each window has ``conv_id``, ``first_turn`` (the index of its first new turn), the formatted
    ``text``, ``n_tokens``, and ``n_repeated`` (the number of leading turns repeated from earlier
    windows). ``loss_spans`` holds the (``start``, ``length``) in code points of the new assistant
    texts, so each is a training target exactly once. A leading system turn starts every window of
    its conversation. Turns are never truncated: one that does not fit alongside the system turn
    gets its own window, flagged ``over_budget``.

    Null texts and roles are treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text; duplicate rows are kept. Rows with a null id form a single conversation. Empty
    input produces no windows. Other columns are ignored.
    """
    turns, max_turns = _with_prefix_sums(conversations, count_tokens)
    hot_keys = HotKeys.of(turns, "conversation", row_count=max_turns)
    system_turns = turns.filter("is_system").select(
        "conversation", _render_turn().alias("system")
    )
    window_parts = _collect_window_parts(
        turns, _compute_window_spans(turns, system_turns, budget, hot_keys), budget
    )
    windows = salted_join(window_parts, system_turns, "conversation", "left", hot_keys)

    repeated_system = F.when(
        F.col("first_turn") > 0, F.col("system").withField("is_new", F.lit(False))
    )
    parts = F.col("parts")
    n_tokens = F.aggregate(
        "parts.tokens", F.lit(_WINDOW_TOKENS).cast("long"), lambda acc, x: acc + x
    )
    return (
        windows.withColumn(
            "parts", F.array_compact(F.array_prepend(parts, repeated_system))
        )
        .select(
            "conversation.conv_id",
            "first_turn",
            F.concat_ws("", F.lit(template.BEGIN), "parts.formatted").alias("text"),
            _compute_loss_spans(parts).alias("loss_spans"),
            F.size(F.filter(parts, lambda part: ~part.is_new)).alias("n_repeated"),
            n_tokens.alias("n_tokens"),
        )
        .withColumn("over_budget", F.col("n_tokens") > budget.tokens)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add unescaped ``new_turns`` and ``target`` columns, parsed from the text and loss spans."""
    text = F.col("text")
    turns = F.filter(
        template.parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    targets = F.transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span.start + 1, span["length"])),
    )
    return windows.withColumns({"new_turns": turns, "target": F.concat_ws("", targets)})


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of the windows, for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the targets. SHA-256 does not support partial aggregation, so unlike formatting, this
    check requires each conversation to fit in one row.
    """
    lines = F.transform(
        "new_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    content = F.struct("first_turn", F.concat_ws("", lines).alias("lines"), "target")
    per_conversation = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sum(F.length("target")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
            F.sort_array(F.collect_list(content)).alias("content"),
        )
    )
    return per_conversation.select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "content.lines"), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.concat_ws("", "content.target"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _with_prefix_sums(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> tuple[DataFrame, int]:
    """Return turns with index ``place`` and token offset ``before``, and the max turns per id."""
    # Wrap the id in a struct to make the join key null-safe.
    normalized = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("is_last"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn("tokens", (count_tokens(F.col("text")) + _TURN_TOKENS).cast("long"))
    ordered_turns = OrderedGroups.by_range(
        normalized, ["conversation"], ["is_last", "turn", "role", "text"]
    )
    with_offsets = ordered_turns.before(
        place=ordered.count(), before=ordered.total("tokens")
    ).rows
    is_system = (F.col("place") == 0) & (F.col("role") == template.SYSTEM)
    turns, max_index = materialize_with_metric(
        with_offsets.withColumn("is_system", is_system), F.max("place")
    )
    return turns, (max_index or 0) + 1


def _compute_window_spans(
    turns: DataFrame, system_turns: DataFrame, budget: TokenBudget, hot_keys: HotKeys
) -> DataFrame:
    """Compute each window's ``first_turn``, ``last_turn`` and minimum token offset for history."""
    turn_sizes = turns.select("conversation", "place", "before", "tokens", "is_system")
    system_sizes = system_turns.select(
        "conversation", F.col("system.tokens").alias("system_tokens")
    )
    system_tokens = F.coalesce("system_tokens", F.lit(0))
    capacity = F.greatest(budget.tokens - _WINDOW_TOKENS - system_tokens, F.lit(1))
    history_tokens = F.least(F.lit(budget.history_tokens), F.floor(capacity / 2))
    # The first window has no history, so its stride gains those tokens. It always includes a turn.
    end_offset = F.greatest(
        F.col("before") + F.col("tokens") - system_tokens - history_tokens - 1, F.lit(0)
    )
    stride_index = F.when(F.col("before") <= system_tokens, 0).otherwise(
        F.floor(end_offset / (capacity - history_tokens))
    )
    with_strides = salted_join(
        turn_sizes, system_sizes, "conversation", "left", hot_keys
    ).withColumns(
        {
            "room": capacity,
            "stride": stride_index,
            "tokens": F.when(F.col("is_system"), 0).otherwise(F.col("tokens")),
        }
    )
    by_stride = Window.partitionBy("conversation", "stride")
    exceeds_capacity = (F.col("stride") > 0) & (
        F.sum("tokens").over(by_stride) > F.col("room")
    )
    needs_own_window = exceeds_capacity & (
        F.col("place") == F.min("place").over(by_stride)
    )
    history_budget = F.least(
        F.lit(budget.history_tokens), F.max("room") - F.sum("tokens")
    )
    return (
        with_strides.withColumn("stands_alone", needs_own_window)
        .groupBy("conversation", "stride", "stands_alone")
        .agg(
            F.min("place").alias("first_turn"),
            F.max("place").alias("last_turn"),
            (F.min("before") - F.greatest(history_budget, F.lit(0))).alias(
                "history_from"
            ),
        )
    )


def _collect_window_parts(
    turns: DataFrame, spans: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Collect each window's rendered history and new turns into a sorted ``parts`` array."""
    start_index = F.greatest(F.col("first_turn") - budget.history_turns, F.lit(0))
    is_new = F.col("place") >= F.col("first_turn")
    is_history = ~F.col("is_system") & (F.col("before") >= F.col("history_from"))
    return (
        spans.withColumn("place", F.explode(F.sequence(start_index, "last_turn")))
        .join(turns, ["conversation", "place"])
        .filter(is_new | is_history)
        .groupBy("conversation", "first_turn")
        .agg(
            F.sort_array(
                F.collect_list(_render_turn().withField("is_new", is_new))
            ).alias("parts")
        )
    )


def _render_turn() -> Column:
    """Render a turn with the chat template, recording its opening and closing marker lengths."""
    role = F.col("role")
    opening = template.opening_marker(role)
    closing = template.closing_marker(role)
    return F.struct(
        "place",
        "tokens",
        F.concat(opening, template.escape(F.col("text")), closing).alias("formatted"),
        F.length(opening).alias("lead"),
        F.length(closing).alias("trail"),
        (role == template.ASSISTANT).alias("is_reply"),
    )


def _compute_loss_spans(parts: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def merge_part(acc: Column, part: Column) -> Column:
        part_length = F.length(part.formatted)
        start = acc.at + part.lead
        length = part_length - part.lead - part.trail
        span = F.struct(start.alias("start"), length.alias("length"))
        appended = F.array_append(acc.spans, span)
        spans = F.when(part.is_reply & part.is_new, appended).otherwise(acc.spans)
        return make_state(acc.at + part_length, spans)

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        parts, make_state(F.lit(len(template.BEGIN)), empty_spans), merge_part
    ).spans
