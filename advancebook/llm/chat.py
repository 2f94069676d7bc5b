"""Render multi-party dialogues as chat training text, once from each participant's perspective.

The participant's own turns become ``assistant`` turns and are the only ones that count toward the
loss. Every other participant becomes a named ``user``. Only Spark's built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from advancebook.llm.expressions import (
    let,
    coalesce_empty,
    array_cumulative_sum,
    array_sum,
)
from advancebook.operators.joins import spread_join
from advancebook.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render every dialogue once for each of its participants.

    The ``system`` speaker keeps its role and is not a participant, so a system-only dialogue
    produces no rows. Null speakers become ``unknown``, null text is treated as empty, and null ids
    form one dialogue. Null turn numbers sort before 0, ties are broken by speaker and text, and
    exact duplicates are dropped. ``<|`` is escaped as ``< |`` in text and names to prevent
    special-token injection. Other columns are ignored.

    To bound task memory, dialogues are split into segments of ``max_turns`` turn numbers. If ties
    give a segment more than ``2 * max_turns`` rows, it is split by turn number, and the tied rows
    are hash-partitioned into further segments.

    Args:
        turns: ``conv_id``, the integer ``turn``, ``text`` and the column named by ``speaker_col``.

    Returns:
        One row per ``conv_id``, ``perspective`` and segment, with ``n_turns``, ``text``,
        ``mask_spans`` and their total length ``n_trained_chars``. ``first_turn`` and ``part``
        define the segment order. A span's ``start`` and exclusive ``end`` are code point offsets
        covering the participant's message and its end-of-turn token.
    """
    normalized = turns.select(
        struct("conv_id").alias("dialogue"),
        col("turn").cast("long").alias("turn"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce_empty("text").alias("text"),
    )
    segment_key = ["dialogue", "segment"]
    segmented = _with_segment(normalized, max_turns)
    transcripts = segmented.groupBy(segment_key).agg(
        sort_array(collect_set(struct("turn", "speaker", "text"))).alias("script")
    )
    participants = normalized.filter(col("speaker") != SYSTEM).select(
        "dialogue", col("speaker").alias("perspective")
    )
    perspectives = spread_join(
        segmented.select(segment_key).distinct(), participants.distinct(), "dialogue"
    )
    rendered = transcripts.join(perspectives, segment_key).select(
        "dialogue.conv_id",
        "perspective",
        col("script")[0]["turn"].alias("first_turn"),
        "segment.part",
        size("script").alias("n_turns"),
        inline(array(_render_dialogue(col("script"), col("perspective")))),
    )
    span_lengths = transform("mask_spans", lambda span: span["end"] - span["start"])
    return rendered.withColumn("n_trained_chars", array_sum(span_lengths))


def _with_segment(turns: DataFrame, max_turns: int) -> DataFrame:
    block = call_function("div", coalesce("turn", lit(0)), lit(max_turns))
    with_block = turns.withColumn("block", block)
    distinct_count = count_distinct(struct("turn", xxhash64("speaker", "text")))
    oversized_blocks = materialize(
        with_block.groupBy("dialogue", "block")
        .agg(ceil(distinct_count / max_turns).alias("parts"))
        .filter(col("parts") > 2)
    )
    part = pmod(xxhash64("speaker", "text"), coalesce("parts", lit(1))).cast("int")
    turn_key = when(col("parts").isNotNull(), col("turn"))
    segment = struct("block", turn_key.alias("turn"), part.alias("part")).alias(
        "segment"
    )
    joined = spread_join(with_block, oversized_blocks, ["dialogue", "block"], "left")
    return joined.select(*turns.columns, segment)


def _render_dialogue(transcript: Column, perspective: Column) -> Column:
    """Render an ordered array of turns as a struct of ``text`` and ``mask_spans``."""

    def render_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == perspective
        name = regexp_replace(_escape_special_tokens(turn["speaker"]), r"\s+", "_")
        role = (
            when(is_assistant, "assistant")
            .when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise(concat(lit("user name="), name))
        )
        body = concat(_escape_special_tokens(turn["text"]), lit(TURN_END))
        return struct(
            concat(lit(TURN_START), role, lit("\n"), body, lit("\n")).alias("text"),
            when(is_assistant, length(body)).alias("trained"),
        )

    def build_span(message: Column, end: Column) -> Column:
        return struct(
            (end - 1 - message["trained"]).alias("start"), (end - 1).alias("end")
        )

    def concat_messages(messages: Column) -> Column:
        ends = array_cumulative_sum(
            transform(messages, lambda message: length(message["text"]))
        )
        spans = F.filter(
            zip_with(messages, ends, build_span), lambda s: s["start"].isNotNull()
        )
        return struct(
            array_join(messages["text"], "").alias("text"), spans.alias("mask_spans")
        )

    return let(transform(transcript, render_message), concat_messages)


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
