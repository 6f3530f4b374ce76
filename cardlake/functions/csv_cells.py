"""Split and validate CSV lines with any number of cells.

`from_csv` needs the column count in advance, pads short lines and reads an empty cell as null. The
jobs must distinguish those cases, so they split lines into arrays. Quantifiers are possessive so
that cells of any length match without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Content of a quoted cell, with embedded quotes either doubled or backslash-escaped.
_DOUBLED_QUOTE_PATTERN = r'(?:[^"]++|"")*+'
_BACKSLASH_ESCAPE_PATTERN = r'(?:[^"\\]++|\\.)*+'


def _cells(line: Column, content_pattern: str, escape_pattern: str) -> Column:
    def unquote(cell: Column) -> Column:
        pattern = f'(?s)^"({content_pattern})"?(.*)'
        unescaped = regexp_replace(
            regexp_extract(cell, pattern, 1), escape_pattern, "$1"
        )
        unquoted = concat(unescaped, regexp_extract(cell, pattern, 2))
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    cell_pattern = lit(f'(?s),((?:"{content_pattern}"?)?+[^,]*+)')
    cells = transform(regexp_extract_all(concat(lit(","), line), cell_pattern), unquote)
    return when(line.contains('"'), cells).otherwise(split(line, ","))


def split_source_line(line: Column) -> Column:
    """Split a source file line into cells. Embedded quotes are escaped by doubling."""
    return _cells(line, _DOUBLED_QUOTE_PATTERN, '"(")')


def split_part_file_line(line: Column) -> Column:
    """Split a Spark-written line into cells. Embedded quotes are escaped with a backslash."""
    return _cells(line, _BACKSLASH_ESCAPE_PATTERN, r'\\(["\\])')


def is_complete_part_file_row(line: Column, num_cells: int) -> Column:
    """Check that the line has exactly `num_cells` cells (quote-aware) and no unclosed quote."""
    cell_pattern = f'(?:"{_BACKSLASH_ESCAPE_PATTERN}"|(?!"))[^,]*+'
    is_complete = line.rlike(
        rf"(?s)^{cell_pattern}(?:,{cell_pattern}){{{num_cells - 1}}}\z"
    )
    return when(line.contains('"'), is_complete).otherwise(
        naive_cell_count(line) == num_cells
    )


def has_balanced_quotes(line: Column) -> Column:
    """Check that a Spark-written line has no unclosed quote, regardless of its cell count."""
    cell_pattern = f'(?:"{_BACKSLASH_ESCAPE_PATTERN}"|(?!"))[^,]*+'
    return ~line.contains('"') | line.rlike(
        rf"(?s)^{cell_pattern}(?:,{cell_pattern})*+\z"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line that uses doubled-quote escaping ends inside a quoted cell."""
    cell_pattern = f'(?:"{_DOUBLED_QUOTE_PATTERN}"|(?!"))[^,]*+'
    return line.contains('"') & ~line.rlike(
        rf"(?s)^{cell_pattern}(?:,{cell_pattern})*+\z"
    )


def naive_cell_count(line: Column) -> Column:
    """Count cells by treating every comma as a delimiter, even inside quotes."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1
