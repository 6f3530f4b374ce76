"""Test the ML jobs for accuracy on held-out data and for data leakage."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, signum, when

from cardlake.functions.calendar import arrived_before
from cardlake.functions.flags import all_null
from cardlake.models.anomaly import anomaly_scores
from cardlake.models.forecast import (
    HOURS_PER_WEEK,
    compute_forecast_rmse,
    forecast_week,
    detect_anomalous_hours,
)
from cardlake.models.fraud import FraudModel, area_under_roc
from cardlake.models.segments import FEATURES, describe_segments, segment_users
from cardlake.operators.messages import decode
from cardlake.plans import learning
from cardlake.schema import (
    IDENTITY_FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    RECORD_FIELDS,
)
from cardlake.sources.dataset import Dataset
from cardlake.sources.topics import FolderTopic
from cardlake.streaming.scoring import start_fraud_scoring
from tests import awkward
from tests.comparing import assert_same_rows, collect_rows
from tests.feeding import run_stream_with_restarts
from tests.made_up import create_df, make_event_time_fields, record, transactions


@pytest.fixture(scope="module")
def model_path(spark, awkward_data, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("fraud") / "model")
    FraudModel.train(Dataset(spark, awkward_data).transactions(), path)
    return path


def test_area_under_roc_gives_ties_half_credit(spark):
    scores = [
        ("Yes", 0.9),
        ("Yes", 0.2),
        ("No", 0.2),
        ("No", 0.1),
        ("yes", 0.0),
        (None, 1.0),
    ]
    scores_df = create_df(spark, scores, "is_fraud STRING, score DOUBLE")
    assert area_under_roc(scores_df, "score") == 3.5 / 4
    assert area_under_roc(scores_df.where("is_fraud = 'No'"), "score") is None


def test_fraud_classifier_meets_auc_threshold_on_holdout(spark, large_data):
    scores_df = learning.fraud_classifier(spark, large_data)
    holdout_df = (
        Dataset(spark, large_data)
        .transactions()
        .where(~arrived_before(date(2024, 4, 1)))
    )
    assert scores_df.where("fraud_score BETWEEN 0 AND 1").count() == holdout_df.count()
    assert area_under_roc(scores_df, "fraud_score") > 0.85


def test_stream_scoring_meets_auc_threshold_on_holdout(spark, large_data):
    holdout_df = (
        Dataset(spark, large_data).messages().where(~arrived_before(date(2024, 2, 1)))
    )
    scores_df = learning.stream_fraud_scoring(spark, large_data).join(
        holdout_df, list(MESSAGE_POSITION_COLUMNS)
    )
    assert area_under_roc(scores_df, "fraud_score") > 0.85


def test_fraud_scores_cover_every_row_and_depend_only_on_identity_fields(
    spark, awkward_data, model_path
):
    df = Dataset(spark, awkward_data).transactions()
    model = FraudModel.load(model_path)
    scores_df = model.score(df).select(*IDENTITY_FIELDS, "fraud_score")
    assert scores_df.where("fraud_score BETWEEN 0 AND 1").count() == df.count()
    assert_same_rows(scores_df, model.score(df.select(*IDENTITY_FIELDS)))


@pytest.mark.parametrize("label", ["No", "Yes", None])
def test_model_trained_without_both_classes_returns_valid_scores(
    spark, tmp_path, label
):
    df = transactions(spark, record(is_fraud=label))
    path = str(tmp_path / "model")
    FraudModel.train(df, path)
    assert 0 <= FraudModel.load(path).score(df).first().fraud_score <= 1


def test_stream_scores_each_message_once_and_rejects_model_change(
    spark, awkward_data, model_path, tmp_path, at
):
    topic = FolderTopic(str(tmp_path / "topic"))
    dataset = Dataset(spark, awkward_data)

    def run_scoring():
        return start_fraud_scoring(spark, topic, model_path, at).result()

    streamed_df = run_stream_with_restarts(
        awkward.topic_rows(), MESSAGE_SCHEMA, tmp_path / "topic", at, run_scoring
    )
    batch_df = FraudModel.load(model_path).score(decode(dataset.messages()))
    expected_score = when(~all_null(*RECORD_FIELDS), col("fraud_score"))
    assert_same_rows(
        streamed_df, batch_df.select(*streamed_df.columns[:-1], expected_score)
    )

    FraudModel.train(dataset.transactions(), str(tmp_path / "other"))
    with pytest.raises(ValueError, match="belongs to model"):
        start_fraud_scoring(spark, topic, str(tmp_path / "other"), at)


def test_anomaly_scores_meet_fraud_auc_threshold(spark, large_data):
    scores_df = learning.transaction_anomaly_scores(spark, large_data)
    assert area_under_roc(scores_df, "anomaly_score") > 0.8


def test_anomaly_scores_are_finite_and_independent_of_labels(
    spark, awkward_data, hot_keys
):
    df = Dataset(spark, awkward_data).transactions()
    scores_by_id = dict(
        collect_rows(anomaly_scores(df).select("delivery_id", "anomaly_score"))
    )
    relabelled_df = anomaly_scores(df.withColumn("is_fraud", lit("Yes")).repartition(3))
    assert (
        dict(collect_rows(relabelled_df.select("delivery_id", "anomaly_score")))
        == scores_by_id
    )
    assert len(scores_by_id) == df.count() and all(
        map(math.isfinite, scores_by_id.values())
    )

    fields_by_id = {
        row[0]: row[1:]
        for row in collect_rows(df.select("delivery_id", *IDENTITY_FIELDS))
    }
    assert len({(fields_by_id[n], scores_by_id[n]) for n in scores_by_id}) == len(
        set(fields_by_id.values())
    )


def test_segments_meet_explained_variance_threshold(spark, medium_data):
    segmented_df = learning.user_segments(spark, medium_data)
    users = segmented_df.toPandas()
    features = users[list(FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(users.segment).transform("mean")
    assert sorted(set(users.segment)) == [0, 1, 2, 3, 4]
    assert (residuals**2).to_numpy().sum() < 0.55 * (scaled**2).to_numpy().sum()
    assert sum(row.users for row in describe_segments(segmented_df).collect()) == len(
        users
    )


@pytest.mark.parametrize("users", [["u1"], ["u1", "twin"]])
def test_segmentation_computes_features_for_one_or_two_users(spark, users):
    purchases = [
        {"amount": math.e - 1, "time": "20:00:00", "use_chip": "Online Transaction"},
        {"amount": math.e**3 - 1, "time": "05:00:00", "day": 22, "use_chip": None},
        {"amount": -1.0},
        {"time": "noon"},
    ]
    df = transactions(
        spark,
        *(record(user_id=user, **purchase) for user in users for purchase in purchases),
    )
    expected = [(user, math.log(2), 2.0, 0.5, 0.5, 0.5, 0) for user in users]
    assert_same_rows(segment_users(df), expected)


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    df = Dataset(spark, medium_data).transactions()
    forecast_df = forecast_week(df, date(2023, 11, 1), date(2024, 4, 24))
    rmse = compute_forecast_rmse(forecast_df)
    assert rmse.forecast < 0.8 * rmse.week_earlier
    plan_output_df = learning.hourly_volume_forecast(spark, medium_data)
    assert_same_rows(plan_output_df, forecast_df.drop("week_earlier_count"))


def test_forecast_depends_only_on_training_window(spark):
    forecast_start = datetime(2024, 1, 15, tzinfo=UTC)

    def make_record_at(hour_offset: int, state: str = "XA") -> dict:
        return record(
            merchant_state=state,
            **make_event_time_fields(forecast_start + timedelta(hours=hour_offset)),
        )

    def run_forecast(*records: dict):
        return forecast_week(
            transactions(spark, *records), date(2024, 1, 1), forecast_start.date()
        )

    training_records = [
        make_record_at(-HOURS_PER_WEEK),
        make_record_at(-2 * HOURS_PER_WEEK),
    ]
    excluded_records = [
        make_record_at(-2 * HOURS_PER_WEEK - 1),
        make_record_at(5),
        make_record_at(0, "XB"),
        make_record_at(-1, ""),
    ]
    forecast_df = run_forecast(*training_records, *excluded_records)
    assert_same_rows(
        forecast_df.drop("actual_count"),
        run_forecast(*training_records).drop("actual_count"),
    )
    totals_df = forecast_df.agg(
        count("*"), F.sum("actual_count"), F.sum("forecast_count")
    )
    assert_same_rows(totals_df, [(HOURS_PER_WEEK, 1, 1.0)])


def test_forecast_follows_trend_given_enough_data(spark):
    monday_expr = "date_add(DATE '2024-01-01', int(id) * 7)"
    trend_df = spark.range(12).selectExpr(
        "explode(sequence(1, 10000 + 1000 * id))",
        *(f"{part}({monday_expr}) AS {part}" for part in ("year", "month", "day")),
        "'12:00:00' AS time",
        "'XA' AS merchant_state",
    )
    forecast_df = forecast_week(trend_df, date(2024, 1, 1), date(2024, 3, 25))
    last_week_count, next_week_count = 21_000, 22_000
    assert (
        last_week_count
        < forecast_df.agg(F.sum("forecast_count")).first()[0]
        <= next_week_count
    )


def test_detects_surges_and_outages_but_ignores_low_volume_noise(spark):
    hours = [
        ("surge", 140, 100.0),
        ("outage", 0, 9.0),
        ("usual", 110, 100.0),
        ("night", 1, 0.01),
    ]
    forecast_df = create_df(
        spark, hours, "name STRING, actual_count LONG, forecast_count DOUBLE"
    )
    anomalies_df = detect_anomalous_hours(forecast_df).select("name", signum("z_score"))
    assert_same_rows(anomalies_df, [("surge", 1.0), ("outage", -1.0)])
