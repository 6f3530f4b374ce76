"""The six gold aggregations. Batch and fully processed streaming inputs give the same results."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from cardlake.frames import stacked
from cardlake.functions.flags import NO, has_error, is_fraud
from cardlake.functions.money import percentage
from cardlake.operators.enrich import processing_timestamp

DistinctCount = Callable[[str], Column]

# 4096 registers: at most 4 KB per group, a typical error of 1.6%, and exact for small groups.
_HLL_LG_CONFIG_K = 12


def exact_distinct(column: str) -> Column:
    """Return an exact distinct count. Spark supports this only in batch queries."""
    return F.count_distinct(column)


def estimated_distinct(column: str) -> Column:
    """Estimate a distinct count with a fixed-size HyperLogLog sketch, suitable for streaming state.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_LG_CONFIG_K))


@dataclass(frozen=True)
class GoldAggregation:
    """An aggregation of enriched transaction counts and amounts by grouping key.

    `count`, `total` and `mean` are the output column names of the base measures. Each entry in
    `flags` adds a count and a percentage. `distinct` maps optional distinct-count output names to
    source columns. `has_few_groups` means that key cardinality does not grow with the data.
    """

    name: str
    keys: tuple[str, ...]
    count: str = "transaction_count"
    total: str = "total_amount"
    mean: str = "avg_amount"
    flags: tuple[str, ...] = ("fraud",)
    distinct: Mapping[str, str] = field(
        default_factory=lambda: {"unique_users": "user_id"}
    )
    fraud_only: bool = False
    has_few_groups: bool = False

    def __call__(
        self,
        enriched: DataFrame,
        count_distinct: DistinctCount | None = None,
        no_error_values: tuple[str, ...] = (NO,),
        now: datetime | None = None,
    ) -> DataFrame:
        """Return one row per key, including null keys, with the analysis name and timestamp."""
        conditions = {"fraud": is_fraud(), "error": has_error(no_error_values)}
        distinct_columns = self.distinct if count_distinct else {}
        rows = enriched.filter(is_fraud()) if self.fraud_only else enriched
        totals = rows.groupBy(*self.keys).agg(
            F.count("*").alias(self.count),
            F.sum("amount").alias(self.total),
            avg("amount").alias(self.mean),
            *(count_if(conditions[flag]).alias(f"{flag}_count") for flag in self.flags),
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
        return totals.select(
            *(name for name in totals.columns if name not in distinct_columns),
            *(
                percentage(f"{flag}_count", self.count).alias(f"{flag}_rate")
                for flag in self.flags
            ),
            *distinct_columns,
            lit(self.name).alias("analysis_type"),
            processing_timestamp(now).alias("analysis_timestamp"),
        )


HOURLY_PATTERNS = GoldAggregation("hourly_patterns", ("hour",), has_few_groups=True)

CITY_PERFORMANCE = GoldAggregation(
    "city_performance",
    ("merchant_city", "merchant_state"),
    distinct={"unique_users": "user_id", "unique_merchants": "merchant_name"},
)

MERCHANT_PERFORMANCE = GoldAggregation(
    "merchant_performance", ("merchant_name", "merchant_city", "mcc")
)

FRAUD_PATTERNS = GoldAggregation(
    "fraud_patterns",
    ("hour", "merchant_city", "amount_category", "use_chip"),
    count="fraud_count",
    total="fraud_amount",
    mean="avg_fraud_amount",
    flags=(),
    distinct={"unique_fraud_users": "user_id"},
    fraud_only=True,
)

USER_BEHAVIOR = GoldAggregation(
    "user_behavior",
    ("user_id",),
    total="total_spent",
    mean="avg_transaction",
    flags=("fraud", "error"),
    distinct={"cities_visited": "merchant_city", "merchants_used": "merchant_name"},
)

WEEKEND_ANALYSIS = GoldAggregation(
    "weekend_analysis", ("is_weekend",), has_few_groups=True
)

GOLD_AGGREGATIONS = {
    analysis.name: analysis
    for analysis in (
        HOURLY_PATTERNS,
        CITY_PERFORMANCE,
        MERCHANT_PERFORMANCE,
        FRAUD_PATTERNS,
        USER_BEHAVIOR,
        WEEKEND_ANALYSIS,
    )
}

ALL_GROUP_KEYS = tuple(
    dict.fromkeys(
        key for analysis in GOLD_AGGREGATIONS.values() for key in analysis.keys
    )
)


def side_by_side(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union all six gold results into a common schema, filling missing columns with null."""
    renamed = [
        results[name].withColumnsRenamed(
            {analysis.total: "total_amount", analysis.mean: "avg_amount"}
        )
        for name, analysis in GOLD_AGGREGATIONS.items()
    ]
    return stacked(renamed).select(
        "analysis_type",
        *ALL_GROUP_KEYS,
        "transaction_count",
        "total_amount",
        "avg_amount",
        "fraud_count",
        "fraud_rate",
        "error_count",
        "error_rate",
    )


def summarize_gold_table(gold: DataFrame, analysis: GoldAggregation) -> DataFrame:
    """Return a single row with a gold table's group count and transaction totals."""
    return gold.agg(
        F.count("*").alias("group_count"),
        coalesce(F.sum(analysis.count), lit(0)).alias("transaction_count"),
        F.sum(analysis.total).alias("total_amount"),
        coalesce(F.sum("fraud_count"), lit(0)).alias("fraud_count"),
    )


def distinct_counts(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the gold distinct counts into one row per analysis, group and `measure`."""
    unpivoted = [
        results[name].unpivot(
            ["analysis_type", *analysis.keys],
            list(analysis.distinct),
            "measure",
            "estimate",
        )
        for name, analysis in GOLD_AGGREGATIONS.items()
    ]
    return stacked(unpivoted).select(
        "analysis_type", "measure", *ALL_GROUP_KEYS, "estimate"
    )
