"""Compute daily dashboard metrics directly from the consumer's part files, without merging."""

import logging

from pyspark.sql import DataFrame

from cardlake.analytics.trade import daily_dashboard
from cardlake.sources.part_files import CommittedParts, with_typed_csv_fields

logger = logging.getLogger(__name__)


def build_dashboard(parts: CommittedParts) -> DataFrame:
    """Compute daily metrics from the valid lines of committed files, logging any exclusions."""
    for reason, file_count, line_count in parts.left_out().collect():
        logger.warning(
            "left out of the dashboard (%s): %d lines in %d files",
            reason,
            line_count,
            file_count,
        )
    return daily_dashboard(with_typed_csv_fields(parts.whole_lines))
