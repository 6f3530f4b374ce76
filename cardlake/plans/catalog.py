"""Registry of plans by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import (
    exports,
    fraud,
    gold,
    ingest,
    learning,
    monitoring,
    quality,
    reports,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (ingest, gold, exports, reports, fraud, quality, monitoring, learning)
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
