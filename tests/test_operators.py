"""Test the skew-handling, ordering and graph operators against plain Python references."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, collect_list, shiftright, sort_array

from cardlake.operators.graph import connected_components, two_core
from cardlake.operators.joins import (
    HotKeys,
    join_by_key,
    lookup,
    prefilter_by_batch_keys,
)
from cardlake.operators.ordered import (
    asof_join,
    with_preceding_aggregates,
    with_previous_position,
)
from cardlake.operators.ranking import rank_values_descending
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third null, one third 0 and one third unique."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 1 THEN 0 WHEN 2 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, hot_keys, how):
    dimension_df = create_df(
        spark, [(None, "none"), (2, "rare"), (-1, "unused")], "key LONG, name STRING"
    )
    assert_same_rows(
        lookup(skewed, dimension_df, ["key"], how),
        join_by_key(skewed, dimension_df, ["key"], how),
    )


def test_prefilter_applies_only_when_key_hashes_fit_broadcast_threshold(
    spark, skewed, configure
):
    batch_df = create_df(spark, [(None,), (2,), (2,), (-1,)], "key LONG")
    configure("spark.sql.autoBroadcastJoinThreshold", "32")
    assert_same_rows(
        prefilter_by_batch_keys(skewed, batch_df, ["key"]),
        skewed.filter("key IS NULL OR key = 2"),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "31")
    assert prefilter_by_batch_keys(skewed, batch_df, ["key"]) is skewed


def test_only_hot_keys_are_salted_into_small_buckets(skewed, hot_keys):
    detected_keys = HotKeys(skewed, ["key"])
    bucket_counts = collect_rows(
        detected_keys.spread(skewed).groupBy("key", "_slice").count()
    )
    assert len(detected_keys.sizes) == 2
    assert max(count for *_, count in bucket_counts) < 40
    assert all(salt == 0 for key, salt, _ in bucket_counts if key)


def test_preceding_aggregates_span_block_boundaries(spark):
    rng = random.Random(4)
    rows = [
        (key, position, rng.choice([None, *range(-5, 9)]))
        for key in ("a", None)
        for position in rng.sample([*range(-60, 60), -(2**63), 2**63 - 1], 70)
    ]
    value_col = col("value")
    result_df = with_preceding_aggregates(
        create_df(spark, rows, "key STRING, position LONG, value LONG"),
        ["key"],
        "position",
        sums={"sum": value_col},
        maxima={"max": value_col},
        totals={"total": value_col},
        block=shiftright("position", 2),
    )

    def expected_row(key, position, value):
        non_null = [(pos, v) for k, pos, v in rows if k == key and v is not None]
        preceding = [v for pos, v in non_null if pos < position]
        return (
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            sum(v for _, v in non_null),
        )

    assert_same_rows(result_df, [expected_row(*row) for row in rows])


def test_previous_position_spans_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names_by_key = {
        "busy": [f"{number:03d}" for number in range(300)],
        None: ["a", "b"],
        "lone": ["c"],
    }
    rows = [
        (key, name) for key, names in names_by_key.items() for name in reversed(names)
    ]
    df = create_df(spark, rows, "key STRING, name STRING")
    expected = [
        (key, *pair)
        for key, names in names_by_key.items()
        for pair in zip(names, [None, *names])
    ]
    assert_same_rows(with_previous_position(df, ["key"], "name", "before"), expected)


def test_ties_share_a_rank(spark):
    values_df = create_df(
        spark, [(v,) for v in (10**15, 5, 5, 0, -(10**9))], "value LONG"
    )
    ranks_df = rank_values_descending(values_df, "value", "rank")
    assert_same_rows(ranks_df, [(10**15, 1), (5, 2), (0, 4), (-(10**9), 5)])


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, hot_keys, forward):
    rng = random.Random(5)
    step = 300_000
    tolerance = 900_000
    events = [(n, rng.choice("aaab"), rng.randint(-40, 40) * step) for n in range(200)]
    left_rows, right_rows = events[:120], events[120:]
    schema = "delivery_id LONG, key STRING, event_second LONG"
    result_df = asof_join(
        create_df(spark, left_rows, schema),
        create_df(spark, right_rows, schema),
        ["key"],
        tolerance,
        forward,
    )

    def find_nearest(key: str, event_second: int) -> tuple:
        gaps = [
            ((ts - event_second) * (1 if forward else -1), n, ts)
            for n, k, ts in right_rows
            if k == key
        ]
        return min(
            (gap for gap in gaps if 0 < gap[0] <= tolerance), default=(None,) * 3
        )[1:]

    assert_same_rows(result_df, [(*row, *find_nearest(*row[1:])) for row in left_rows])


def test_connected_components_handles_long_chain_star_and_disjoint_pairs(
    spark, hot_keys
):
    groups = [
        range(1500),
        range(2000, 2200),
        *(range(n, n + 2) for n in range(3000, 3020, 2)),
    ]
    edges = [(node, node + 1) for node in range(1499)]
    edges += [(group[0], node) for group in groups[1:] for node in group[1:]]
    components_df = connected_components(create_df(spark, edges * 2, "a LONG, b LONG"))
    result_df = components_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in collect_rows(result_df)) == [
        list(group) for group in groups
    ]


def test_two_core_prunes_long_dangling_chains_and_keeps_bridges(spark, hot_keys):
    rng = random.Random(6)
    edges = {(rng.randrange(60), 100 + rng.randrange(60)) for _ in range(110)}
    edges |= {
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1030, 1031),
        (1031, 1032),
        (1032, 1030),
    }
    edges |= {(node, node + 1) for node in range(1002, 1030)}
    edges |= {(1015, 2000), *((node, node + 1) for node in range(2000, 2600))}
    edges |= {(2300, 5000 + leaf) for leaf in range(80)}

    core_edges = edges
    while (
        1 in (degrees := Counter(node for edge in core_edges for node in edge)).values()
    ):
        core_edges = {
            (a, b) for a, b in core_edges if degrees[a] > 1 and degrees[b] > 1
        }

    result_df = two_core(create_df(spark, sorted(edges), "a LONG, b LONG"))
    assert (1015, 1016) in core_edges
    assert_same_rows(result_df, [(a, b, degrees[a], degrees[b]) for a, b in core_edges])
