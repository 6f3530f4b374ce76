"""CSV consumer: write enriched messages to part files for BI tools, and to the console."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.enrich import to_bronze_rows
from cardlake.sources.part_files import CSV_OPTIONS, read_part_files
from cardlake.sources.topics import StartingPosition, Topic
from cardlake.streaming import runtime
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Locations,
    StreamGroup,
    StreamJob,
    Trigger,
)

PART_FILES = "csv_parts"
PROCESSING_TIME_TRIGGER = Trigger(seconds=10)


def start_csv_consumer(
    spark: SparkSession,
    topic: Topic,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    start_at: StartingPosition = "earliest",
    console: bool = False,
) -> StreamJob:
    """Append the bronze columns of every message to `csv_parts`, with a header in each file.

    If `console` is set, a second stream prints the first rows of each batch without truncation.
    It has its own checkpoint, so a slow terminal never blocks the file sink.
    """

    def read_enriched_stream(stream_name: str) -> DataFrame:
        return to_bronze_rows(topic.stream(spark, at.checkpoint(stream_name), start_at))

    output_path = at.table(PART_FILES)
    with StreamGroup() as streams:
        csv_writer = (
            read_enriched_stream(PART_FILES)
            .writeStream.format("csv")
            .options(path=output_path, **CSV_OPTIONS)
        )
        streams.add(
            runtime.start(spark, csv_writer, at.checkpoint(PART_FILES), trigger)
        )
        if console:
            console_writer = (
                read_enriched_stream("console")
                .writeStream.format("console")
                .option("truncate", False)
            )
            console_trigger = (
                AVAILABLE_NOW_TRIGGER if trigger.drains else ZERO_INTERVAL_TRIGGER
            )
            streams.add(
                runtime.start(
                    spark, console_writer, at.checkpoint("console"), console_trigger
                )
            )
    return StreamJob(streams, lambda: read_part_files(spark, output_path))
