r"""Format conversations as training text with a loss mask, using only Spark expressions.

    <turn>user<text>Hello<more>Anyone there?</turn><turn>assistant<text>Yes.</turn>

Consecutive messages with the same role are merged into one turn and delimited by `<more>`, so they
can be parsed back losslessly. Control tokens inside a role or text are escaped with a backslash
(`</turn>` becomes `<\/turn>`), and already escaped tokens get one more. Other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from cardlake.functions.barrier import pushdown_barrier, bind_once
from cardlake.operators.joins import HotKeys

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>"

_CONTROL_SUFFIX_PATTERN = (
    rf"(?=\\*+(?:{'|'.join(token[1:] for token in (OPEN, TEXT, MORE, CLOSE))}))"
)
_MERGE_FAN_IN = 16
_TURNS_PER_TASK = 4096
_PAGE_CHARS = 1024


def escape(text: Column) -> Column:
    """Escape all control tokens in `text`."""
    return regexp_replace(text, f"<{_CONTROL_SUFFIX_PATTERN}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, rf"<\\{_CONTROL_SUFFIX_PATTERN}", "<")


def format_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows into one row per conversation.

    Returns `conv_id`, `formatted` and `loss_spans`. Each span holds the zero-based `start` and the
    `length`, in code points, of the text of a message whose role is in `loss_roles`. Conversations
    too large for one task are formatted in parallel as segments, which are then concatenated. If
    the result itself could be too large for a row, set `turns_per_row` to split conversations into
    ranges of that many turn numbers, each formatted separately and numbered in the `part` column.

    Messages are ordered by turn (nulls last), with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows are kept, and rows with a null `conv_id` form a single
    conversation. Other columns are ignored. Empty input produces no rows.
    """
    keys = ["conv_id"]
    if turns_per_row is not None:
        messages = messages.withColumn("part", floor(col("turn") / turns_per_row))
        keys.append("part")
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    df = messages.select(*keys, message.alias("message"))

    hot_keys = HotKeys(df, keys)
    segments = _build_segments(df.filter(~hot_keys.hold_row()), keys, loss_roles)
    if hot_keys.exist():
        segments = segments.union(
            _build_long_segments(df.filter(hot_keys.hold_row()), keys, loss_roles)
        )
    header = col("passage.first_header")
    return segments.select(
        *keys,
        concat(header, "passage.body", lit(CLOSE)).alias("formatted"),
        _shift_spans(col("passage.spans"), length(header)).alias("loss_spans"),
    )


def parse_messages(formatted: Column) -> Column:
    """Parse a formatted conversation into an ordered array of unescaped (`role`, `text`)."""

    def parse_turn(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1))).alias("role")
        texts = split(fields[1], MORE)
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    turns = array_remove(split(formatted, CLOSE), "")
    return flatten(
        transform(transform(turns, lambda turn: split(turn, TEXT)), parse_turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator.

    Indexing by code point scans from the start of the string, so spans are read from short pages.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        page_index = floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        span_pages = F.slice(
            pages, page_index + 1, ceil((offset + span["length"]) / _PAGE_CHARS)
        )
        return unescape(substr(array_join(span_pages, ""), offset + 1, span["length"]))

    def concat_spans(pages: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: extract_span(span, pages)), ""
        )

    pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return bind_once(pages, concat_spans)


def _build_segments(
    df: DataFrame, keys: list[str], loss_roles: Sequence[str]
) -> DataFrame:
    """Sort each key's messages and merge them into one segment in the `passage` column."""
    sorted_messages = sort_array(collect_list("message"))
    segments = transform(
        sorted_messages, lambda message: _message_to_segment(message, loss_roles)
    )
    return _merge_segments(df.groupBy(*keys).agg(segments.alias("passages")))


def _build_long_segments(
    df: DataFrame, keys: list[str], loss_roles: Sequence[str]
) -> DataFrame:
    """Like `_build_segments`, but sort and format each range of turn numbers separately."""
    turn_range = struct(
        "message.unnumbered", floor(col("message.turn") / _TURNS_PER_TASK)
    )
    range_segments = _build_segments(
        df.withColumn("stretch", turn_range), [*keys, "stretch"], loss_roles
    )
    sorted_segments = sort_array(collect_list(struct("stretch", "passage")))["passage"]
    return _merge_segments(
        range_segments.groupBy(*keys).agg(sorted_segments.alias("passages"))
    )


def _message_to_segment(message: Column, loss_roles: Sequence[str]) -> Column:
    """Convert a single message to a segment.

    A segment represents consecutive messages. Its `body`, of length `chars`, omits the first turn's
    header and the last turn's closing tag, since either turn may continue in an adjacent segment.
    """
    header = concat(lit(OPEN), escape(message["role"]), lit(TEXT))

    def build_segment(body: Column) -> Column:
        body_spans = array(struct(lit(0).alias("start"), length(body).alias("length")))
        return struct(
            header.alias("first_header"),
            header.alias("last_header"),
            body.alias("body"),
            length(body).alias("chars"),
            when(message["role"].isin(*loss_roles), body_spans)
            .otherwise(array())
            .alias("spans"),
        )

    return bind_once(escape(message["text"]), build_segment)


def _merge_segments(df: DataFrame) -> DataFrame:
    """Reduce the `passages` array to a single segment in the `passage` column.

    Uses a tree reduction, since appending sequentially would copy the accumulated text once per
    segment.
    """

    def merge_level(segments: Column, _: Column) -> Column:
        def merge_group(start: Column) -> Column:
            rest = F.slice(segments, start + 2, _MERGE_FAN_IN - 1)
            return aggregate(rest, segments[start], _concat_segments)

        group_starts = sequence(lit(0), size(segments) - 1, lit(_MERGE_FAN_IN))
        return transform(group_starts, merge_group)

    levels = sequence(lit(0), floor(log(float(_MERGE_FAN_IN), size("passages"))))
    merged = aggregate(levels, "passages", merge_level)[0]
    return df.withColumn("passage", pushdown_barrier(merged)).drop("passages")


def _concat_segments(left: Column, right: Column) -> Column:
    """Concatenate two segments, merging the turns at the boundary if they have the same role."""
    turn_break = concat(lit(CLOSE), right["first_header"])
    separator = when(left["last_header"] == right["first_header"], MORE).otherwise(
        turn_break
    )
    offset = left["chars"] + length(separator)
    return struct(
        left["first_header"].alias("first_header"),
        right["last_header"].alias("last_header"),
        concat(left["body"], separator, right["body"]).alias("body"),
        (offset + right["chars"]).alias("chars"),
        concat(left["spans"], _shift_spans(right["spans"], offset)).alias("spans"),
    )


def _shift_spans(spans: Column, offset: Column) -> Column:
    return transform(
        spans, lambda span: span.withField("start", span["start"] + offset)
    )
