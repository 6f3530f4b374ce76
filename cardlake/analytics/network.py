"""Graph-based fraud analysis of users, cards and merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
)

from cardlake.functions.flags import all_non_empty, is_fraud
from cardlake.operators.graph import connected_components, propagate_scores, two_core
from cardlake.operators.joins import HotKeys, lookup
from cardlake.storage.scratch import materialize


def _node_id(node_type: str, column: str) -> Column:
    """Build a node ID prefixed with its type to avoid collisions between node types."""
    return concat(lit(f"{node_type}:"), column)


def shared_card_groups(transactions: DataFrame) -> DataFrame:
    """Return each user's connected component in the shared-card graph, with its fraud count.

    A card's users are linked only to its lowest user ID, so a card with n users produces n - 1
    edges. Users with no shared cards are left out of the graph and form single-user groups.
    """
    user_cards = materialize(
        transactions.filter(all_non_empty("user_id", "card_number"))
        .groupBy("user_id", "card_number")
        .agg(count_if(is_fraud()).alias("frauds"))
    )
    card_holders = user_cards.groupBy("card_number").agg(
        F.min("user_id").alias("holder"), count("*").alias("users")
    )
    shared_cards = materialize(card_holders.filter("users > 1"))
    user_cards = HotKeys(shared_cards, ["card_number"], count="users").lookup(
        user_cards, shared_cards, "left"
    )
    edges = user_cards.filter("user_id <> holder").selectExpr(
        "user_id AS a", "holder AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")

    # Count each card only for its holder, so summing per group does not double count.
    is_holder = isnull("holder") | (col("holder") == col("user_id"))
    users = materialize(
        user_cards.groupBy("user_id")
        .agg(count_if(is_holder).alias("cards"), F.sum("frauds").alias("frauds"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = users.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("cards").alias("group_cards"),
        F.sum("frauds").alias("group_fraud_count"),
    )
    return lookup(users.select("user_id", "component"), groups, ["component"]).drop(
        "component"
    )


def fraud_ring_cores(transactions: DataFrame) -> DataFrame:
    """Return the edges in the 2-core of the card-merchant fraud graph.

    Isolated fraud is pruned until every remaining card and merchant has at least two edges.
    """
    edges = (
        transactions.filter(is_fraud() & all_non_empty("card_number", "merchant_name"))
        .groupBy("card_number", "merchant_name")
        .agg(count("*").alias("fraud_count"), F.sum("amount").alias("fraud_amount"))
        .withColumns(
            {
                "a": _node_id("card", "card_number"),
                "b": _node_id("merchant", "merchant_name"),
            }
        )
    )
    return two_core(edges).selectExpr(
        "card_number",
        "merchant_name",
        "degree_a AS card_links",
        "degree_b AS merchant_links",
        "fraud_count",
        "fraud_amount",
    )


def fraud_risk_propagation(
    transactions: DataFrame, restart_prob: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Score users and merchants by proximity to known fraud, weighted by transaction count.

    `own_risk` is a node's fraud rate. `spread_risk` is its score after `iterations` rounds of
    propagation between neighbours, so a user with no fraud can still score highly by shopping at
    merchants where fraud is common.
    """
    edges = materialize(
        transactions.filter(all_non_empty("user_id", "merchant_name"))
        .groupBy(
            _node_id("user", "user_id").alias("a"),
            _node_id("merchant", "merchant_name").alias("b"),
        )
        .agg(count("*").alias("weight"), count_if(is_fraud()).alias("frauds"))
    )
    nodes = (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(
            count("*").alias("neighbour_count"),
            (F.sum("frauds") / F.sum("weight")).alias("own"),
        )
    )
    return propagate_scores(
        nodes, edges.drop("frauds"), restart_prob, iterations
    ).selectExpr(
        "substring_index(node, ':', 1) AS node_kind",
        "substr(node, instr(node, ':') + 1) AS node_name",
        "neighbour_count",
        "own AS own_risk",
        "score AS spread_risk",
    )
