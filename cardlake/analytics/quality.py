"""Data quality reports for transactions and their source Kafka topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    substr,
    trim,
    unix_seconds,
    when,
)

from cardlake.functions.barrier import pushdown_barrier
from cardlake.functions.calendar import (
    DAY,
    with_valid_event_second,
    utc_date,
    utc_month,
)
from cardlake.functions.json_values import (
    unwrap_json_object,
    json_shape,
    mark_strings,
    marked_value_type,
    parse_wrapped_json,
    decode_utf8,
)
from cardlake.operators.messages import decode_message_key
from cardlake.operators.ordered import (
    exact_percentile,
    build_cumulative_histogram,
    with_preceding_aggregates,
)
from cardlake.schema import INTEGER_FIELDS, NUMERIC_FIELDS, RECORD_FIELDS

DELAY_PERCENTILES = (50, 95, 99)


def field_quality_profile(transactions: DataFrame) -> DataFrame:
    """Profile null, distinct, empty and padded counts and max length per field and arrival month.

    Value counts are aggregated first, so the checks run once per distinct value.
    """
    stack_args = ", ".join(
        (
            f"'{name}', string(NULL), double({name})"
            if name in NUMERIC_FIELDS
            else f"'{name}', {name}, double(NULL)"
        )
        for name in RECORD_FIELDS
    )
    unpivot_expr = (
        f"stack({len(RECORD_FIELDS)}, {stack_args}) AS (field_name, text, number)"
    )
    value_counts = (
        transactions.withColumn("arrival_month", utc_month("kafka_timestamp"))
        .selectExpr("arrival_month", unpivot_expr)
        .groupBy("arrival_month", "field_name", "text", "number")
        .count()
    )
    text = col("text")
    is_null = text.isNull() & isnull("number")
    is_text_field = ~col("field_name").isin(*NUMERIC_FIELDS)

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("arrival_month", "field_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_if(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_text_field, count_rows_if(text == "")).alias("empty_count"),
        when(is_text_field, count_rows_if(text != trim(text))).alias("padded_count"),
        F.max(length(text)).alias("max_length"),
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Compare the top-level field names and JSON types in messages with the declared schema.

    Decoding silently ignores 'unknown' fields and nulls 'wrong_type' fields; this reports how often
    and since when. Most messages share a few layouts, so messages are grouped by layout first and
    each layout is parsed only once.
    """
    layout = json_shape(decode_utf8(col("message_value"))).alias("layout")
    layouts = messages.groupBy(layout).agg(
        count("*").alias("message_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    parsed = parse_wrapped_json(
        mark_strings(col("layout")), "MAP<STRING, STRING>", "end"
    )
    return (
        layouts.withColumn("parsed", pushdown_barrier(parsed))
        .select(
            "*", inline(_deduplicate_fields(unwrap_json_object(col("parsed"), "end")))
        )
        .withColumn("field_name", substr("key", lit(2)))
        .withColumn("json_type", marked_value_type(col("value")))
        .groupBy("field_name", "json_type", _field_status().alias("field_status"))
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _field_status() -> Column:
    name = col("field_name")
    json_type = col("json_type")
    type_matches = (
        when(name.isin(*INTEGER_FIELDS), json_type == "integer")
        .when(name.isin(*NUMERIC_FIELDS), json_type.isin("integer", "decimal"))
        .otherwise(json_type == "string")
    )
    return (
        when(~name.isin(*RECORD_FIELDS), "unknown")
        .when(type_matches | (json_type == "null"), "ok")
        .otherwise("wrong_type")
    )


def _deduplicate_fields(fields: Column) -> Column:
    """Return the last entry for each key. Parsed maps retain duplicate keys in source order."""
    names = map_keys(fields)
    entries = map_entries(fields)
    field_count = size(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, field_count), entry["key"])

    has_duplicates = size(array_distinct(names)) < field_count
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and the most frequent key per Kafka partition.

    Gaps may indicate lost messages, out-of-order timestamps make a timestamp-based replay include
    older messages, and a hot key can explain partition lag. A message is out of order if any
    earlier offset has a later timestamp.
    """
    offset = col("kafka_offset")
    timestamp = col("kafka_timestamp")
    ordered_messages = with_preceding_aggregates(
        messages.select("kafka_partition", offset, timestamp),
        ["kafka_partition"],
        "kafka_offset",
        maxima={"previous_offset": offset, "latest_stamp": timestamp},
    )
    gap_size = coalesce(offset - 1 - col("previous_offset"), lit(0))
    partition_stats = ordered_messages.groupBy("kafka_partition").agg(
        count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(gap_size > 0).alias("gap_count"),
        F.max(gap_size).alias("largest_gap"),
        count_if(timestamp < col("latest_stamp")).alias("out_of_order_count"),
    )
    top_keys = (
        messages.filter("message_key IS NOT NULL")
        .groupBy("kafka_partition", "message_key")
        .count()
        .groupBy("kafka_partition")
        .agg(
            F.min(struct(-col("count"), "message_key"))["message_key"].alias(
                "message_key"
            ),
            F.max("count").alias("top_key_count"),
        )
        .select(
            "kafka_partition", decode_message_key().alias("top_key"), "top_key_count"
        )
    )
    return partition_stats.join(top_keys, "kafka_partition", "left").fillna(
        {"top_key_count": 0}
    )


def arrival_delay_profile(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-arrival delay, in seconds, per arrival date.

    Useful for choosing streaming watermarks. `late_count` counts rows delayed by more than a day.
    `early_count` counts rows that arrived before their event time, which suggests clock skew.
    """
    delays = with_valid_event_second(transactions).select(
        utc_date("kafka_timestamp").alias("arrival_date"),
        (unix_seconds("kafka_timestamp") - col("event_second")).alias("delay"),
    )
    daily_groups = build_cumulative_histogram(
        delays, ["arrival_date"], "delay"
    ).groupBy("arrival_date")
    return daily_groups.agg(
        F.sum("value_rows").alias("row_count"),
        expr("sum(IF(delay < 0, value_rows, 0))").alias("early_count"),
        expr(f"sum(IF(delay > {DAY}, value_rows, 0))").alias("late_count"),
        *(
            exact_percentile("delay", percent).alias(f"p{percent}_delay")
            for percent in DELAY_PERCENTILES
        ),
        F.max("delay").alias("max_delay"),
    )
