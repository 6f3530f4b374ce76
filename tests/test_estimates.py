"""Validate approximate aggregations against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cardlake.analytics.gold import GOLD_AGGREGATIONS, distinct_counts, exact_distinct
from cardlake.functions.calendar import with_valid_event_date
from cardlake.operators.enrich import enrich
from cardlake.plans.gold import stream_approx_distinct_counts
from cardlake.plans.monitoring import stream_approx_heavy_hitters
from cardlake.plans.reports import approx_amount_quantiles, approx_rolling_active_users
from cardlake.schema import DELIVERY_SCHEMA
from cardlake.sources.dataset import Dataset
from cardlake.sources.file_streams import read_parquet_stream
from cardlake.streaming.gold import start_distinct_estimates
from cardlake.streaming.leaders import (
    MAX_COUNTERS,
    HEAVY_HITTER_FIELDS,
    start_heavy_hitters,
)
from cardlake.tables.stored import open_table
from tests import awkward
from tests.comparing import assert_same_rows, collect_rows
from tests.feeding import run_stream_with_restarts
from tests.made_up import make_delivery_rows, record


def exact_counts(dataset: Dataset):
    enriched_df = enrich(dataset.transactions())
    return distinct_counts(
        {
            name: aggregation(enriched_df, exact_distinct)
            for name, aggregation in GOLD_AGGREGATIONS.items()
        }
    )


def test_approx_distinct_counts_are_within_tolerance(spark, large_data):
    exact = {
        row[:-1]: row[-1]
        for row in collect_rows(exact_counts(Dataset(spark, large_data)))
    }
    estimated = collect_rows(stream_approx_distinct_counts(spark, large_data))
    assert len(estimated) == len(exact)
    assert all(
        row[-1] == pytest.approx(exact[row[:-1]], rel=0.06, abs=1) for row in estimated
    )


def test_distinct_estimates_survive_restarts_and_count_empty_strings(
    spark, awkward_data, tmp_path, at
):
    def run_stream():
        stream_df = read_parquet_stream(spark, str(tmp_path / "input"), DELIVERY_SCHEMA)
        return start_distinct_estimates(enrich(stream_df), at).result()

    estimated_df = run_stream_with_restarts(
        awkward.transaction_rows(), DELIVERY_SCHEMA, tmp_path / "input", at, run_stream
    )
    assert_same_rows(estimated_df, exact_counts(Dataset(spark, awkward_data)))


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    amounts_by_group = defaultdict(list)
    df = Dataset(spark, data_dir).transactions().dropna(subset="amount")
    for mcc, use_chip, amount in collect_rows(df.select("mcc", "use_chip", "amount")):
        amounts_by_group[mcc, use_chip].append(amount)

    estimated = collect_rows(approx_amount_quantiles(spark, data_dir))
    for mcc, use_chip, count, min_amount, *quantiles, max_amount in estimated:
        amounts = sorted(amounts_by_group.pop((mcc, use_chip)))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not amounts_by_group


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_approx_rolling_active_users_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users_by_state_day = defaultdict(list)
    df = with_valid_event_date(
        Dataset(spark, data_dir).transactions().filter("user_id <> ''")
    )
    for state, day, user_id in collect_rows(
        df.select("merchant_state", "event_date", "user_id")
    ):
        users_by_state_day[state, day.toordinal()].append(user_id)

    estimated = collect_rows(approx_rolling_active_users(spark, data_dir))
    assert len(estimated) == len(users_by_state_day)
    for state, day, count, *estimates in estimated:
        assert count == len(users_by_state_day[state, day.toordinal()])
        for window_size, estimate in zip((1, 7, 30), estimates, strict=True):
            window_days = (day.toordinal() - offset for offset in range(window_size))
            active_users = set().union(
                *(
                    users_by_state_day.get((state, window_day), ())
                    for window_day in window_days
                )
            )
            assert estimate == pytest.approx(len(active_users), rel=0.05, abs=1)


def check_heavy_hitters(reported_rows: list[tuple], input_rows: list[dict]) -> None:
    for field in HEAVY_HITTER_FIELDS:
        counts = Counter(row[field] for row in input_rows if row[field])
        total = counts.total()
        heavy_hitters = {
            value: metrics for name, value, *metrics in reported_rows if name == field
        }
        assert {
            value for value, count in counts.items() if count >= total / 200
        } <= set(heavy_hitters)
        for value, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total and counts[value] >= 0.004 * total
            assert abs(estimate - counts[value]) <= 0.0005 * total + 1


def test_detects_heavy_hitters_in_sample_data(spark, large_data):
    rows = (
        Dataset(spark, large_data)
        .transactions()
        .select(*HEAVY_HITTER_FIELDS)
        .toArrow()
        .to_pylist()
    )
    check_heavy_hitters(
        collect_rows(stream_approx_heavy_hitters(spark, large_data)), rows
    )


def test_heavy_hitters_keep_bounded_state_across_restarts(spark, tmp_path, at):
    user_ids = (
        [f"rare{i}" for i in range(19_000)]
        + ["busy"] * 821
        + ["edge"] * 100
        + ["below"] * 79
    )
    user_ids += [None, ""] * 300
    random.Random(9).shuffle(user_ids)
    rows = make_delivery_rows(
        record(user_id=user_id, card_number=str(i), merchant_name=None)
        for i, user_id in enumerate(user_ids)
    )

    def run_stream():
        stream_df = read_parquet_stream(spark, str(tmp_path / "input"), DELIVERY_SCHEMA)
        return start_heavy_hitters(stream_df, at).result()

    heavy_hitters_df = run_stream_with_restarts(
        rows, DELIVERY_SCHEMA, tmp_path / "input", at, run_stream
    )
    check_heavy_hitters(collect_rows(heavy_hitters_df), rows)
    assert (
        open_table(spark, at.table("heavy_hitters")).read().count() <= 2 * MAX_COUNTERS
    )
