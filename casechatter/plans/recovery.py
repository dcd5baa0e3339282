"""Recover tweets that were split across several lines by embedded line breaks.

A line that matches the record-start pattern begins a group, which runs until the next such line.
If the start line is not a complete record, the group's lines are joined with spaces up to the first
line that completes one.

No file or group has to fit in a single task. Both are split into chunks of consecutive lines, and
only small per-chunk summaries are combined. Text is collected only for the recovered records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.numbers import floor_div
from casechatter.plans.feed import (
    RECORD_PATTERN,
    SEPARATORS,
    parse_records,
    build_record_pattern,
)
from casechatter.sources.inbox import folder_day
from casechatter.storage.scratch import materialize

LINES_PER_CHUNK = 50_000

_RECORD_START_PATTERN = r"^[0-9]+;'"
_GROUP_KEY = ["file_path", "first_line"]


def recover_broken_tweets(
    lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Reassemble and parse multiline records, returning each with its ``file_path``, first ``line_no`` and ``line_count``."""
    fragments = _group_broken_lines(lines, lines_per_chunk)
    first_chunk, last_chunk = (
        floor_div(F.col(line_col), lines_per_chunk)
        for line_col in ("first_line", "last_line")
    )
    record_spans = _find_record_end_lines(fragments).withColumn(
        "chunk", F.explode(F.sequence(first_chunk, last_chunk))
    )
    record_lines = fragments.join(record_spans, [*_GROUP_KEY, "chunk"]).filter(
        F.col("line_no") <= F.col("last_line")
    )
    ordered_texts = F.sort_array(
        F.collect_list(F.struct("line_no", "line_text"))
    ).getField("line_text")
    reassembled = record_lines.groupBy(*_GROUP_KEY).agg(
        F.count("*").cast("int").alias("line_count"),
        F.array_join(ordered_texts, " ").alias("line_text"),
    )
    return parse_records(
        reassembled.withColumnRenamed("first_line", "line_no"),
        "file_path",
        "line_no",
        "line_count",
    )


def _group_broken_lines(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Return the lines of groups that start with an incomplete record, each with its group's ``first_line``."""
    text = F.col("line_text")
    flagged_lines = (
        lines.filter(folder_day(F.col("file_path")).isNotNull())
        .withColumn(
            "is_whole",
            F.when(text.rlike(_RECORD_START_PATTERN), text.rlike(RECORD_PATTERN)),
        )
        .select(
            "file_path",
            floor_div(F.col("line_no"), lines_per_chunk).alias("chunk"),
            "line_no",
            F.when(~F.col("is_whole").eqNullSafe(True), text).alias("line_text"),
            F.when(
                F.col("is_whole").isNotNull(), F.struct("line_no", "is_whole")
            ).alias("opener"),
        )
    )
    chunk_window = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_group_start = flagged_lines.withColumns(
        {
            "last_opener": F.max("opener").over(full_chunk_window),
            "opener": F.max("opener").over(chunk_window),
        }
    )
    # Keep each chunk's last start line even if it is a complete record: the next chunk's leading lines belong to its group.
    candidate_lines = materialize(
        with_group_start.filter(
            ~F.col("opener.is_whole").eqNullSafe(True)
            | (F.col("line_no") == F.col("last_opener.line_no"))
        )
    )

    preceding_chunks_window = (
        Window.partitionBy("file_path")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_starts = (
        candidate_lines.groupBy("file_path", "chunk")
        .agg(F.max("last_opener").alias("last_opener"))
        .select(
            "file_path",
            "chunk",
            F.max("last_opener").over(preceding_chunks_window).alias("inherited"),
        )
    )
    group_start = F.coalesce("opener", "inherited")
    return (
        candidate_lines.join(preceding_starts, ["file_path", "chunk"])
        .filter(~group_start.getField("is_whole"))
        .select(
            "file_path",
            group_start.getField("line_no").alias("first_line"),
            "chunk",
            "line_no",
            "line_text",
        )
    )


def _find_record_end_lines(fragments: DataFrame) -> DataFrame:
    """Find the ``last_line`` of each group that completes a record.

    Parsing is modelled as a state machine whose state is the number of separators matched. A range of
    lines is summarised by a transition table (``moves``) that maps each start state to an end state, or to
    the negated line number at which the record completes. The tables are composed per chunk, then per group.
    """
    line_transitions = fragments.select(
        *_GROUP_KEY, "chunk", "line_no", _build_line_transitions().alias("moves")
    )
    chunk_transitions = line_transitions.groupBy(*_GROUP_KEY, "chunk").agg(
        _compose_transitions("line_no")
    )
    group_transitions = chunk_transitions.groupBy(*_GROUP_KEY).agg(
        _compose_transitions("chunk")
    )
    return group_transitions.select(
        *_GROUP_KEY, (-F.col("moves")[0]).alias("last_line")
    ).filter(F.col("last_line") > 0)


def _build_line_transitions() -> Column:
    text, transitions = F.col("line_text"), []
    for state in range(len(SEPARATORS) + 1):
        transition = F.when(
            text.rlike(build_record_pattern(SEPARATORS[state:], closed=True)),
            -F.col("line_no"),
        )
        for next_state in range(len(SEPARATORS), state, -1):
            transition = transition.when(
                text.rlike(
                    build_record_pattern(SEPARATORS[state:next_state], closed=False)
                ),
                next_state,
            )
        transitions.append(transition.otherwise(state))
    return F.array(*transitions)


def _compose_transitions(order_col: str) -> Column:
    ordered_transitions = F.sort_array(
        F.collect_list(F.struct(order_col, "moves"))
    ).getField("moves")
    initial_states = F.sequence(F.lit(0).cast("bigint"), F.lit(len(SEPARATORS)))

    def apply_transitions(states: Column, transitions: Column) -> Column:
        return F.transform(
            states,
            lambda state: F.when(state < 0, state).otherwise(
                F.get(transitions, state.cast("int"))
            ),
        )

    return F.aggregate(ordered_transitions, initial_states, apply_transitions).alias(
        "moves"
    )
