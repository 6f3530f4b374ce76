"""The `command` decorator for declaring CLI subcommands, and their shared options."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.messages import select_delivery_columns
from cardlake.sources.part_files import CommittedParts
from cardlake.sources.text_folder import list_committed_files, read_text_files
from cardlake.tables.stored import read_stored

CommandHandler = Callable[[SparkSession, Namespace], None]


class Option:
    """An argparse argument definition. An option without a default or an action is required."""

    def __init__(self, name: str, description: str, **kwargs):
        self.name = name
        self.details = {"help": description, **kwargs}
        if name.startswith("-") and not kwargs.keys() & {"default", "action"}:
            self.details["required"] = True


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: CommandHandler
    options: tuple[Option, ...]

    def add_to(self, subparsers) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for option in self.options:
            parser.add_argument(option.name, **option.details)


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a handler in a `Command` with the given options."""
    return lambda handler: Command(handler, options)


TOPIC = Option(
    "--topic", "kafka://host:port/name, or a folder that stands in for a topic"
)
TABLES = Option("--tables", "the folder for the job's tables")
TABLE = Option("--table", "the table's folder")
PARTS = Option("--parts", "the folder of the consumer's part files")
TRANSACTIONS = Option(
    "--transactions", "bronze or other decoded transactions: a table, or Parquet"
)


def read_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    """The rows that --transactions names."""
    return select_delivery_columns(read_stored(spark, args.transactions))


def get_committed_parts(spark: SparkSession, args: Namespace) -> CommittedParts:
    """Return the committed part files in the --parts folder."""
    committed_files = list_committed_files(spark, args.parts)
    lines = read_text_files(spark, args.parts, base_names=True).all_lines()
    return CommittedParts(lines, committed_files)
