"""Assemble CSV records with multiline quoted fields without reading each file in a single task.

Whether a line starts inside a quoted field depends on all preceding lines. However, each line
either resets the quote state to a known value, preserves it or toggles it. The state is therefore
the value at the last reset, inverted once per toggle since, and running aggregates can compute it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from cardlake.functions.csv_cells import ends_inside_quotes
from cardlake.operators.ordered import with_preceding_aggregates
from cardlake.storage.scratch import materialize

_FILE_KEYS = ["file_name"]


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Group numbered lines into CSV records, joining each record's lines with a line feed.

    Returns TEXT_LINE_SCHEMA rows, numbered by each record's first line, plus a `line_count` column.
    A record with an unclosed quote extends to the end of its file.
    """
    line_text = col("line_text")
    ends_quoted_from_outside, ends_quoted_from_inside = map(
        ends_inside_quotes, (line_text, concat(lit('"'), line_text))
    )
    transitions = materialize(
        lines.select(
            *_FILE_KEYS,
            "line_no",
            (ends_quoted_from_outside & ~ends_quoted_from_inside)
            .cast("int")
            .alias("flips"),
            when(
                ends_quoted_from_outside == ends_quoted_from_inside,
                ends_quoted_from_outside.cast("int"),
            ).alias("fixes"),
        )
    )
    toggle_agg = {"flipped": col("flips")}
    toggle_counts = materialize(
        with_preceding_aggregates(transitions, _FILE_KEYS, "line_no", sums=toggle_agg)
    )
    reset_state = when(
        isnotnull("fixes"), struct("line_no", expr("fixes + flipped AS state"))
    )
    quote_states = materialize(
        with_preceding_aggregates(
            toggle_counts, _FILE_KEYS, "line_no", maxima={"fixed": reset_state}
        ).selectExpr(
            *_FILE_KEYS,
            "line_no",
            "(coalesce(fixed.state, 0) + flipped) % 2 = 1 AS continues",
        )
    )
    first_line_agg = {"first_line": when(~col("continues"), col("line_no"))}
    continuation_lines = with_preceding_aggregates(
        quote_states, _FILE_KEYS, "line_no", maxima=first_line_agg
    ).filter("continues")

    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    return (
        lines.join(continuation_lines, [*_FILE_KEYS, "line_no"], "left")
        .groupBy(*_FILE_KEYS, coalesce("first_line", "line_no").alias("first_line"))
        .agg(array_join(sorted_lines["line_text"], "\n"), count("*"))
        .toDF(*_FILE_KEYS, "line_no", "line_text", "line_count")
    )
