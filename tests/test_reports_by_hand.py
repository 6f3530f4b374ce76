"""Test reports on small inputs against hand-computed results, not a reference implementation."""

from datetime import date

from cardlake.analytics import customers, merchants, sequences, trade
from tests.comparing import assert_same_rows
from tests.made_up import record, transactions

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


def test_busiest_hours(spark):
    saturday_rows = [record(), record(), record(time="09:00:00")]
    invalid_rows = [record(time="9:00:00"), record(month=13)]
    hours_df = trade.busiest_hours(
        transactions(spark, *saturday_rows, record(day=21), *invalid_rows)
    )
    assert_same_rows(
        hours_df.filter(
            "transaction_count > 0 OR (hour = 0 AND day_of_week IN (2, 7))"
        ),
        [
            (0, 14, 3, 0.75, 1),
            (0, 9, 1, 0.25, 2),
            (1, 14, 1, 1.0, 1),
            (2, 0, 0, None, 1),
            (7, 14, 2, 2 / 3, 1),
            (7, 9, 1, 1 / 3, 2),
            (7, 0, 0, 0.0, 3),
        ],
    )


def test_top_cities_includes_ties_after_rounding_to_cents(spark):
    sales = [("A", "X", 0.1), ("A", "X", 0.2), ("A", None, 0.295), ("B", "X", 1.5)]
    sales += [("C", "X", -0.1), ("", "X", 99.0), ("B", "X", None)]
    rows = (
        record(merchant_city=c, merchant_state=s, amount=amount)
        for c, s, amount in sales
    )
    assert_same_rows(
        trade.top_cities_by_value(transactions(spark, *rows), top=2),
        [
            ("B", "X", 1, 1.5, 1, 0.75),
            ("A", "X", 2, 0.3, 2, 0.15),
            ("A", None, 1, 0.3, 2, 0.15),
        ],
    )


def test_top_merchants_reports_both_count_and_value_ranks(spark):
    sales = [("many", None)] * 3 + [
        ("dear", 90.0),
        ("mid", 5.0),
        ("mid", 5.0),
        ("loss", -1.0),
    ]
    rows = (
        record(merchant_name=name, amount=amount)
        for name, amount in [*sales, ("", 999.0)]
    )
    assert_same_rows(
        merchants.top_merchants(transactions(spark, *rows), top=1).drop(
            "merchant_city", "mcc"
        ),
        [("many", 3, 0.0, 1, 3), ("dear", 1, 90.0, 3, 1)],
    )


def test_monthly_growth_requires_positive_previous_month(spark):
    sales = [
        ("a", 1, 10.0),
        ("a", 2, 15.0),
        ("a", 4, 1.0),
        ("b", 1, -10.0),
        ("b", 2, 5.0),
    ]
    rows = (
        record(merchant_name=name, month=month, amount=amount)
        for name, month, amount in sales
    )
    assert_same_rows(
        merchants.merchant_monthly_growth(transactions(spark, *rows)),
        [
            ("a", JANUARY, 10.0, None, None, None),
            ("a", FEBRUARY, 15.0, 10.0, 0.5, 0.75),
            ("a", APRIL, 1.0, None, None, 1.0),
            ("b", JANUARY, -10.0, None, None, None),
            ("b", FEBRUARY, 5.0, -10.0, None, 0.25),
        ],
    )


def test_weekend_lift_normalizes_by_day_count(spark):
    rows = [
        record(),
        record(),
        record(day=22),
        record(day=23, mcc=None),
        record(day=32),
    ]
    assert_same_rows(
        trade.weekend_lift_by_category(transactions(spark, *rows)),
        [("0382", 2, 1, 25.0, 6.25, 4.0), (None, 0, 1, 0.0, 6.25, 0.0)],
    )


def test_error_type_breakdown(spark):
    errors = ["Bad PIN, Bad PIN,Glitch", "Bad PIN", " , ", "No", None]
    rows = [
        record(errors=text, user_id=user)
        for text, user in zip(errors, ["a", "", *"abc"])
    ]
    assert_same_rows(
        trade.error_type_breakdown(transactions(spark, *rows)).drop(
            "use_chip", "fraud_count"
        ),
        [("Bad PIN", 2, 1, 40.0), ("Glitch", 1, 1, 20.0), ("Unspecified", 1, 1, 20.0)],
    )


def test_user_cohort_retention(spark):
    visits = [("a", 1), ("a", 1), ("a", 4), ("b", 1), ("c", 2), ("", 1)]
    rows = (record(user_id=user, month=month) for user, month in visits)
    assert_same_rows(
        customers.user_cohort_retention(transactions(spark, *rows)),
        [
            (JANUARY, 0, 2, 2, 1.0, 37.5),
            (JANUARY, 3, 2, 1, 0.5, 12.5),
            (FEBRUARY, 0, 1, 1, 1.0, 12.5),
        ],
    )


def test_double_charges_ignores_redelivered_transactions(spark):
    times = ["10:00:00", "10:00:00", "10:02:00", "10:02:01", "10:04:02"]
    rows = [
        *(record(time=time) for time in times),
        record(time="10:04:03", errors="Bad PIN"),
    ]
    double_charges_df = sequences.double_charges(transactions(spark, *rows))
    actual_df = double_charges_df.select(
        "delivery_id", "previous_delivery_id", "gap_seconds"
    )
    assert_same_rows(actual_df, [(3, 1, 120), (4, 3, 1)])


def test_refund_matches_latest_purchase_within_sixty_days(spark):
    purchases = [
        record(day=1),
        record(day=2),
        record(day=2),
        record(day=3, errors="Bad PIN"),
    ]
    refunds = [
        record(amount=-12.5, month=m, day=day) for m, day in [(1, 2), (3, 2), (3, 3)]
    ]
    matched_df = sequences.refund_matching(transactions(spark, *purchases, *refunds))
    actual_df = matched_df.select("delivery_id", "purchase_delivery_id")
    assert_same_rows(actual_df, [(5, 1), (6, 2), (7, None)])


def test_rapid_state_changes_only_flags_in_person_transactions_within_one_hour(spark):
    events = [
        ("10:00:00", "xa"),
        ("10:30:00", "XA"),
        ("11:30:00", "xb"),
        ("12:30:01", "XC"),
    ]
    rows = [record(time=time, merchant_state=state) for time, state in events]
    rows.append(
        record(time="11:00:00", merchant_state="XD", use_chip="Online Transaction")
    )
    changes_df = sequences.rapid_state_changes(transactions(spark, *rows))
    assert_same_rows(
        changes_df.drop("card_number", "event_time"), [(3, "XB", 2, "XA", 3600)]
    )
