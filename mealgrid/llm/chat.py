"""Format conversations as training windows that fit a token budget, with a loss mask.

Long conversations are split at turn boundaries, where the cumulative token count exceeds the budget.
Each window starts with the system turn and some overlapping history, followed by its new turns. The
loss mask covers only new assistant turns, so each one is a training target exactly once.

Only built-in DataFrame functions are used.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from mealgrid.operators.ranking import add_running_total
from mealgrid.operators.skew import (
    add_group_aggregates,
    broadcast_if_small,
    find_hot_keys,
)
from mealgrid.sources.storage import materialize_table

# Chat template for a turn: TURN_START, role, newline, text, TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TEMPLATE_TOKENS = 5

# Segment size as a multiple of the token budget. Turns are collected per segment so that no row holds an
# entire long conversation. This value does not affect the output.
BUDGETS_PER_SEGMENT = 32


def escape(text: Column) -> Column:
    r"""Escape special tokens: ``<|`` becomes ``<\|``, and ``<\|`` gains another backslash. Nothing else changes."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one token per four UTF-8 bytes, the usual heuristic for BPE tokenizers."""
    return ceil(octet_length(text) / 4)


def format_windows(
    turns_df: DataFrame,
    *,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    ``first_token``     token offset of the first new turn in the conversation; the sort key for windows
    ``text``            the escaped turns, rendered with the chat template
    ``repeated_turns``  number of leading turns repeated from earlier windows
    ``loss_spans``      the loss mask: zero-based ``start`` and ``length`` of each target text, in code points
    ``tokens``          token count; exceeds ``budget`` only if a single turn plus the system turn already does

    ``count_tokens`` receives the escaped text; it may instead return a column of exact counts. At most
    ``history`` tokens of whole turns are repeated. The system turn is the first turn, if it has that role.
    Turns are never truncated or dropped.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Empty input
    produces no windows. Other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    text = escape(coalesce("text", lit("")))
    tokens = greatest(count_tokens(text).cast("bigint"), lit(0)) + TEMPLATE_TOKENS
    role = coalesce("role", lit(""))
    prepared_df = turns_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        tokens.alias("tokens"),
    )
    segments_df = _split_into_segments(prepared_df, budget, history)

    token_totals_df = prepared_df.groupBy(_conversation_key()).agg(
        F.sum("tokens").alias("tokens")
    )
    long_conversations_df = materialize_table(
        token_totals_df.filter(col("tokens") > budget * BUDGETS_PER_SEGMENT).drop(
            "tokens"
        )
    )
    if long_conversations_df.isEmpty():
        return _render_windows(
            _split_into_windows(
                segments_df.withColumn("entry", lit(None)), budget, history
            )
        )
    long_turns_df = prepared_df.select("*", _conversation_key()).join(
        broadcast_if_small(long_conversations_df), "conversation", "semi"
    )
    entries_df = broadcast_if_small(
        _add_entry_offsets(
            _split_into_segments(long_turns_df, budget, history), budget, history
        )
    )
    with_entries_df = segments_df.select("*", _conversation_key()).join(
        entries_df, ["conversation", "stretch"], "left"
    )
    return _render_windows(_split_into_windows(with_entries_df, budget, history))


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of ``role`` and ``text`` structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        lines = split(substr(rendered_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_target_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return transform(
        loss_spans, lambda span: unescape(substr(text, span.start + 1, span.length))
    )


def digest_windows(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the windows, for reconciliation with the source.

    ``n_turns``, ``turns_sha256``     non-repeated turns, each serialized as role, newline, text, newline
    ``loss_chars``, ``loss_sha256``   all text covered by the loss mask, in order and unescaped
    ``formatted_chars``, ``n_windows``, ``most_tokens``   window size statistics

    SHA-256 is sequential, so unlike the formatting step this collects an entire conversation into one row.
    """
    parsed_df = windows_df.withColumn("turns", parse_turns(col("text")))
    new_turns = F.slice("turns", col("repeated_turns") + 1, size("turns"))
    serialized_turns = transform(
        new_turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )

    def concat_in_order(parts: Column) -> Column:
        texts = collect_list(struct("first_token", array_join(parts, "").alias("text")))
        return array_join(sort_array(texts).text, "")

    loss_text = concat_in_order(extract_target_texts(col("text"), col("loss_spans")))
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(size(new_turns)).alias("n_turns"),
        sha2(concat_in_order(serialized_turns), 256).alias("turns_sha256"),
        loss_text.alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
        F.max("tokens").alias("most_tokens"),
    )
    loss_cols = F.length("loss").cast("bigint").alias("loss_chars"), sha2(
        "loss", 256
    ).alias("loss_sha256")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_windows",
        "most_tokens",
    )


def _conversation_key() -> Column:
    """Return ``conv_id`` as a null-safe string join key."""
    return to_json(struct("conv_id")).alias("conversation")


def _segment_index(token_offset: Column, budget: int) -> Column:
    return floor(token_offset / (budget * BUDGETS_PER_SEGMENT))


def _system_end() -> Column:
    return coalesce(col("system.end"), lit(0))


def _fits_budget(start: Column, turn: Column, budget: int, history: int) -> Column:
    """Check whether a window whose new turns begin at ``start`` can extend through ``turn`` within the budget."""
    return least(start, _system_end() + history) + turn.end - start <= budget


def _split_into_segments(turns_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per segment (``stretch``), with the system turn and all ``turns`` of windows starting in it."""
    order_by = [col("turn").asc_nulls_last(), "role", "text"]
    hot_keys = find_hot_keys(turns_df, ["conv_id"])
    offsets_df = add_running_total(
        turns_df, ["conv_id"], order_by, col("tokens"), "end", hot_keys
    )
    start = col("end") - col("tokens")
    turn = struct(start.alias("start"), "end", "role", "text")
    system_turn = F.max(when((start == 0) & (col("role") == "system"), turn))
    offsets_df = add_group_aggregates(
        offsets_df, ["conv_id"], hot_keys, system=system_turn
    )

    min_window_start = greatest(least(start, col("end") - budget), lit(0))
    segment_indices = sequence(
        _segment_index(min_window_start, budget),
        _segment_index(start + history, budget),
    )
    return (
        offsets_df.select(
            "conv_id",
            "system",
            turn.alias("turn"),
            explode(segment_indices).alias("stretch"),
        )
        .groupBy("conv_id", "stretch")
        .agg(
            first("system").alias("system"),
            sort_array(collect_list("turn")).alias("turns"),
        )
    )


def _add_entry_offsets(segments_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Compute each segment's ``entry``: the token offset of its first window, given all preceding windows.

    Only a segment's first few turns are candidates, and each candidate determines an entry in a later segment.
    These links are followed from the start of the conversation by pointer jumping, doubling the distance each pass.
    """
    segment = col("stretch")

    def compute_jump(first_turn: Column) -> Column:
        def advance_window(window: Column, turn: Column) -> Column:
            start = when(
                _fits_budget(window.start, turn, budget, history), window.start
            ).otherwise(turn.start)
            should_advance = (turn.start == window.end) & (
                _segment_index(start, budget) == segment
            )
            return when(
                should_advance, struct(start.alias("start"), turn.end.alias("end"))
            ).otherwise(window)

        last_window = aggregate(
            "turns",
            struct(first_turn.start.alias("start"), first_turn.end.alias("end")),
            advance_window,
        )
        return struct(first_turn.start.alias("entry"), last_window.end.alias("next"))

    def is_entry_candidate(turn: Column) -> Column:
        is_near_start = (turn.start > col("first_own")) & (
            _segment_index(turn.start - budget, budget) < segment
        )
        return (turn.start == col("first_own")) | is_near_start

    starts_in_segment = F.filter(
        col("turns.start"), lambda start: _segment_index(start, budget) == segment
    )
    jumps_df = segments_df.select(
        "*", explode(F.slice(starts_in_segment, 1, 1)).alias("first_own")
    )
    jumps_df = jumps_df.select(
        _conversation_key(),
        "stretch",
        inline(transform(F.filter("turns", is_entry_candidate), compute_jump)),
    )
    jumps_df = materialize_table(
        jumps_df.filter(_segment_index(col("next"), budget) > segment).drop("stretch")
    )

    reachable_df = jumps_df.filter(col("entry") == 0).drop("next")
    while not jumps_df.filter(col("entry") == 0).isEmpty():
        reachable_df = materialize_table(
            reachable_df.union(
                jumps_df.join(reachable_df, reachable_df.columns, "semi").drop("entry")
            )
        )
        first_hop_df = jumps_df.toDF("conversation", "entry", "via")
        second_hop_df = jumps_df.toDF("conversation", "via", "next")
        jumps_df = materialize_table(
            first_hop_df.join(second_hop_df, ["conversation", "via"]).drop("via")
        )
    return reachable_df.withColumn("stretch", _segment_index(col("entry"), budget))


def _split_into_windows(segments_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window with its ``turns``. Turns before ``first_token`` are repeated context."""
    system_end = _system_end()
    segment = col("stretch")

    def make_span_array(start: Column, end: Column) -> Column:
        return array(struct(start.alias("start"), end.alias("end")))

    def add_turn(spans: Column, turn: Column) -> Column:
        start = try_element_at(spans, lit(-1)).start
        fits = _fits_budget(start, turn, budget, history)
        extended_spans = concat(
            F.slice(spans, 1, size(spans) - 1), make_span_array(start, turn.end)
        )
        return when(fits, extended_spans).otherwise(
            concat(spans, make_span_array(turn.start, turn.end))
        )

    def build_window(span: Column) -> Column:
        context_start = least(
            span.start,
            greatest(system_end, span.start - history, span.end - budget + system_end),
        )
        window_turns = F.filter(
            "turns", lambda turn: (turn.start >= context_start) & (turn.end <= span.end)
        )
        system_prefix = array_compact(array(when(context_start > 0, col("system"))))
        return struct(
            span.start.alias("first_token"),
            concat(system_prefix, window_turns).alias("turns"),
        )

    turns_from_entry = F.filter(
        "turns", lambda turn: (segment == 0) | (turn.start >= col("entry"))
    )
    spans = aggregate(
        turns_from_entry,
        array().cast("array<struct<start: bigint, end: bigint>>"),
        add_turn,
    )
    spans = F.filter(spans, lambda span: _segment_index(span.start, budget) == segment)
    return segments_df.select("conv_id", inline(transform(spans, build_window)))


def _render_windows(windows_df: DataFrame) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(TURN_START), url_encode(turn.role), lit("\n"))

    def is_new_turn(turn: Column) -> Column:
        return turn.start >= col("first_token")

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(render_header(turn))
        length = F.length(turn.text)
        with_target = array_append(
            acc.spans, struct(start.alias("start"), length.alias("length"))
        )
        spans = when(
            is_new_turn(turn) & (turn.role == "assistant"), with_target
        ).otherwise(acc.spans)
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    initial_acc = struct(lit(0), array()).cast(
        "struct<chars: int, spans: array<struct<start: int, length: int>>>"
    )
    rendered_turns = transform(
        "turns", lambda turn: concat(render_header(turn), turn.text, lit(TURN_END))
    )
    return windows_df.select(
        "conv_id",
        "first_token",
        array_join(rendered_turns, "").alias("text"),
        size(F.filter("turns", lambda turn: ~is_new_turn(turn))).alias(
            "repeated_turns"
        ),
        aggregate("turns", initial_acc, accumulate_loss_spans).spans.alias(
            "loss_spans"
        ),
        aggregate(
            "turns",
            lit(0).cast("bigint"),
            lambda acc, turn: acc + turn.end - turn.start,
        ).alias("tokens"),
    )
