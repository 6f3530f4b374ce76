"""Co-locate items that share a key in bounded-size tasks, without materializing pairs.

The owner of a shared key is the lowest item that has it. Every item with that key joins the group
identified by the owner's own lowest owner. A cluster of near-duplicates, which shares many keys, is
therefore compared about once instead of once per key. Groups extend only two hops, so unrelated
clusters are not merged transitively.

A group that is too large for one task is split into blocks. The unit of work is a tile: a one-block
tile covers the pairs within that block, and a two-block tile covers the pairs across the blocks.
Comparing within blocks first resolves most of an oversized group of near-duplicates in linear time.
Only the unresolved members then need to be compared with all the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardlake.llm.corpus import store, materialize_and_count
from cardlake.operators.joins import lookup

TILE_KEYS = ["group", "left_block", "right_block"]
BLOCK_BYTES = 1 << 20

_MAX_MEMBERS_PER_BLOCK = 512


def with_candidate_groups(items: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the items that share a key with another, adding sorted `groups` and `centrality`.

    `items` has `item` (a content hash) and its number of `copies`. `postings` has `key` and `item`
    for every copy, and is scanned several times. Items that share a key also share a group.
    """
    key_stats = postings.groupBy("key").agg(
        F.min("item").alias("owner"),
        F.max("item").alias("last"),
        count("*").alias("holders"),
    )
    key_owners = store(key_stats.filter("owner < last").drop("last"))
    item_owners = store(
        lookup(postings, key_owners.hint("shuffle_hash"), ["key"])
        .groupBy("item", "owner")
        .agg(F.sum(col("holders").cast("double")).alias("holders"))
    )
    owner_groups = item_owners.groupBy(col("item").alias("owner")).agg(
        F.min("owner").alias("group")
    )
    item_groups = (
        lookup(item_owners, owner_groups, ["owner"])
        .groupBy("item")
        .agg(
            sort_array(collect_set("group")).alias("groups"),
            F.sum("holders").alias("met"),
        )
    )
    return (
        items.join(item_groups, "item")
        .withColumn("centrality", expr("met / copies"))
        .drop("met")
    )


class CandidateGroups:
    """Partitions rows from `with_candidate_groups`, joined with their `text`, into tiles.

    Tiles are sorted by `TILE_KEYS` and then by `sort_cols`. Each row also has its own `block` and
    `earlier_groups`; two rows whose earlier groups are disjoint share no group before this one.
    """

    def __init__(self, rows: DataFrame, sort_cols: list[str], block_bytes: int):
        self._order = sort_cols
        self._block_bytes = block_bytes
        weight = greatest(
            octet_length("text"), lit(block_bytes // _MAX_MEMBERS_PER_BLOCK)
        )
        self.members = store(
            rows.select("*", posexplode("groups").alias("earlier", "group"))
            .withColumns(
                {"earlier_groups": F.slice("groups", 1, "earlier"), "weight": weight}
            )
            .drop("groups", "earlier")
        )
        hub = F.max(struct("centrality", "item"))["item"].alias("hub")
        block_counts = self.members.groupBy("group").agg(
            self._blocks(lit(True)).alias("blocks"), hub
        )
        self._sizes, self.crowded_groups = materialize_and_count(
            block_counts, col("blocks") > 1
        )

    def crowd(self) -> DataFrame:
        """Return the `members` of groups that span multiple blocks."""
        return lookup(self.members, self._sizes.filter("blocks > 1"), ["group"], "semi")

    def tiles_within_blocks(self) -> DataFrame:
        """Build one tile per block, linked by replicating the group's most central member to each."""
        own_block = _assign_block("blocks")
        all_blocks = sequence(lit(0), col("blocks") - 1)
        blocks = when(col("item") == col("hub"), all_blocks).otherwise(array(own_block))
        rows = lookup(self.members, self._sizes, ["group"]).withColumn(
            "block", explode(blocks)
        )
        return self._dealt(rows.withColumn("partner", col("block")))

    def tiles_of_open_pairs(self, members: DataFrame, is_settled: Column) -> DataFrame:
        """Build tiles covering each pair of a group's `members` once, unless both are settled."""
        members = members.withColumn("is_settled", is_settled)
        block_counts = members.groupBy("group").agg(
            self._blocks(~col("is_settled")).alias("open"),
            self._blocks(col("is_settled")).alias("settled"),
        )
        settled_block = when(col("is_settled"), col("open") + _assign_block("settled"))
        partner_blocks = expr("sequence(0, IF(is_settled, open, open + settled) - 1)")
        return self._dealt(
            lookup(members, block_counts.filter("open > 0"), ["group"])
            .withColumn("block", settled_block.otherwise(_assign_block("open")))
            .withColumn("partner", explode(partner_blocks))
        )

    def _blocks(self, condition: Column) -> Column:
        total_weight = F.sum(when(condition, col("weight")))
        return least(count_if(condition), ceil(total_weight / self._block_bytes))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(
                *self.members.columns,
                "block",
                least("block", "partner").alias("left_block"),
                greatest("block", "partner").alias("right_block"),
            )
            .repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, *self._order)
        )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("item", "group"), block_count_col)
