"""Command-line interface. Run `python -m cardlake COMMAND --help` for details on each job."""

import logging
import signal
from argparse import ArgumentParser
from collections.abc import Sequence

from cardlake.cli import batch, reports, streams
from cardlake.session import DELTA_SETTINGS, build_session
from cardlake.storage.scratch import ScratchScope

logger = logging.getLogger("cardlake")

_EXIT_INTERRUPTED = 130


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "cardlake", description="Card-transaction analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS, *reports.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Ctrl+C and SIGTERM stop its streams cleanly; checkpoints let them resume."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)

    uses_delta = getattr(args, "format", None) == "delta"
    spark = build_session(
        f"cardlake {args.command}", DELTA_SETTINGS if uses_delta else None
    )
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, signal.default_int_handler)
    try:
        with ScratchScope():
            args.run(spark, args)
    except KeyboardInterrupt:
        logger.info("interrupted")
        raise SystemExit(_EXIT_INTERRUPTED) from None
    finally:
        spark.stop()
