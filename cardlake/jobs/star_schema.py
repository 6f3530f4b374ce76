"""Star schema for BI: a fact table of deliveries with card and merchant dimensions."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, monotonically_increasing_id, xxhash64

from cardlake.frames import cached
from cardlake.functions.calendar import event_date, utc_month
from cardlake.operators.joins import HotKeys, join_by_key
from cardlake.tables.partitioning import partition_by_month
from cardlake.tables.table import Table

CARD_ATTRIBUTES = ("user_id", "card_number")
MERCHANT_ATTRIBUTES = (
    "merchant_name",
    "merchant_city",
    "merchant_state",
    "zip_code",
    "mcc",
)

_FACT_SCHEMA = (
    "delivery_id LONG, card_key LONG, merchant_key LONG, event_date DATE, amount DOUBLE,"
    " is_fraud STRING, arrival_month DATE"
)


def fingerprint(attributes: Sequence[str]) -> Column:
    """Hash the attributes together with their null flags, because xxhash64 ignores nulls."""
    return xxhash64(*attributes, *map(isnull, attributes))


class Dimension:
    """Dimension table with a stable surrogate key for each distinct combination of attributes."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, attributes: Sequence[str]
    ):
        self.key = key
        self.attributes = attributes
        self.fingerprint = fingerprint(attributes).alias(f"{key}_fingerprint")
        attributes_ddl = ", ".join(f"{name} STRING" for name in attributes)
        self.table = Table(spark, path, f"{key} LONG, {attributes_ddl}")

    def add_members(self, rows: DataFrame) -> None:
        """Insert new members with surrogate keys above the current maximum.

        Keys are generated per task and have gaps. Unlike hashes they cannot collide, and they
        are used only after being written, so a task retry cannot change them.
        """
        members_df = rows.select(*self.attributes).distinct()
        next_key = 1
        if self.table.exists():
            existing_df = self.table.read()
            members_df = join_by_key(
                members_df, existing_df.drop(self.key), self.attributes, "anti"
            )
            next_key += existing_df.agg(F.max(self.key)).first()[0]
        keyed_df = members_df.withColumn(
            self.key, monotonically_increasing_id() + next_key
        )
        self.table.append(keyed_df, rebalance=False)

    @contextmanager
    def stored_keys(self) -> Iterator[tuple[DataFrame, list[str]]]:
        """Yield a surrogate key lookup table and the names of its join columns.

        The join key is the fingerprint, which avoids shuffling the attributes with every row. It
        is exact for rows whose members are stored, unless two members share a fingerprint. On
        such a hash collision, the join falls back to the attribute columns.
        """
        members_df = self.table.read()
        with cached(members_df.select(self.key, self.fingerprint)) as fingerprints_df:
            collisions_df = (
                fingerprints_df.groupBy(fingerprints_df.drop(self.key).columns)
                .count()
                .filter("count > 1")
            )
            lookup_df = fingerprints_df if collisions_df.isEmpty() else members_df
            yield lookup_df, lookup_df.drop(self.key).columns


class StarSchema:
    """The `dim_card`, `dim_merchant` and `fact_transaction` tables under one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.dimensions = (
            Dimension(
                spark, f"{base_dir}/dim_merchant", "merchant_key", MERCHANT_ATTRIBUTES
            ),
            Dimension(spark, f"{base_dir}/dim_card", "card_key", CARD_ATTRIBUTES),
        )
        self.facts = Table(
            spark,
            f"{base_dir}/fact_transaction",
            _FACT_SCHEMA,
            partition_by_month("arrival_month"),
        )

    def load(self, deliveries_df: DataFrame) -> None:
        """Insert new dimension members, then new facts. Idempotent, even after a partial load."""
        for dimension in self.dimensions:
            dimension.add_members(deliveries_df)
        hashed_df = deliveries_df.select(
            "*", *(dimension.fingerprint for dimension in self.dimensions)
        )
        with ExitStack() as stack:
            lookups = [
                stack.enter_context(dimension.stored_keys())
                for dimension in self.dimensions
            ]
            facts_df = self._new_facts(
                hashed_df, [name for _, join_cols in lookups for name in join_cols]
            )
            for lookup_df, join_cols in lookups:
                facts_df = (
                    HotKeys(hashed_df, join_cols)
                    .lookup(facts_df, lookup_df)
                    .drop(*join_cols)
                )
            self.facts.append(facts_df, rebalance=False)

    def read(self) -> DataFrame:
        """Return all facts joined with their dimension attributes."""
        facts_df = joined_df = self.facts.read().drop("arrival_month")
        for dimension in reversed(self.dimensions):
            joined_df = HotKeys(facts_df, [dimension.key]).lookup(
                joined_df, dimension.table.read()
            )
        return joined_df

    def _new_facts(
        self, deliveries_df: DataFrame, join_cols: Sequence[str]
    ) -> DataFrame:
        date_cols = {
            "event_date": event_date(),
            "arrival_month": utc_month("kafka_timestamp"),
        }
        facts_df = deliveries_df.withColumns(date_cols)
        facts_df = facts_df.select(
            "delivery_id", "amount", "is_fraud", *date_cols, *join_cols
        )
        if self.facts.exists():
            existing_df = self.facts.read(self.facts.partitions_of(facts_df))
            facts_df = facts_df.join(
                existing_df.select("delivery_id"), "delivery_id", "anti"
            )
        return facts_df
