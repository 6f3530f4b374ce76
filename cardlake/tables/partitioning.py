"""Partition expressions that let a batch read and write only the partitions it needs.

Each SQL expression maps a row to a partition number. It is stored with the table and cannot change.
"""

from collections.abc import Sequence

from cardlake.functions.calendar import DAY

UNPARTITIONED = "0"


def partition_by_days(seconds_expr: str, days: int) -> str:
    """Partition epoch seconds into periods of `days` days. Nulls go to partition 0."""
    return f"coalesce(floor(({seconds_expr}) / {days * DAY}), 0)"


def partition_by_month(date_expr: str) -> str:
    """Partition by the `month_index` of a date."""
    return f"year({date_expr}) * 12 + month({date_expr}) - 1"


def partition_by_hash(
    keys: Sequence[str], num_buckets: int, within: str = UNPARTITIONED
) -> str:
    """Split each partition of `within` into `num_buckets` buckets by hashing `keys`."""
    if num_buckets == 1:
        return within
    return (
        f"({within}) * {num_buckets} + pmod(xxhash64({', '.join(keys)}), {num_buckets})"
    )
