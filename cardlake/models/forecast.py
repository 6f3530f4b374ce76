"""Forecast next week's hourly transaction counts per state, as a baseline for anomaly detection.

A forecast is the product of the total weekly volume, the state's share and the hour-of-week
seasonality. Recent weeks are weighted more heavily. Estimates are smoothed according to sample
size, to avoid fitting noise in low-volume states or short histories.
"""

from datetime import date
from statistics import fmean, linear_regression

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    timestamp_seconds,
    when,
)

from cardlake.functions.calendar import HOUR, start_of_day, with_valid_event_second
from cardlake.functions.flags import all_non_empty
from cardlake.storage.scratch import materialize

HOURS_PER_WEEK = 7 * 24

_HALF_LIFE_WEEKS = 12
_TREND_WEEKS = 12

# Transaction count at which a seasonality or trend estimate has the same weight as its prior.
_SMOOTHING_ROWS = 20_000


def forecast_week(
    transactions: DataFrame, history_start: date, week_start: date
) -> DataFrame:
    """Forecast the 168 hours from `week_start` for each state seen since `history_start`.

    `forecast_count` uses only rows before `week_start`. `actual_count` and `week_earlier_count`
    are included for evaluation.
    """
    origin = int(start_of_day(week_start).timestamp())
    history_hours = (week_start - history_start).days * 24
    if history_hours <= 0:
        raise ValueError(
            f"nothing to learn from between {history_start} and {week_start}"
        )

    hourly_counts = materialize(
        _aggregate_hourly_counts(transactions, origin, history_hours)
    )
    week = col("week")
    slot = col("slot")
    count = col("count")
    # Safe to collect: one row per hour of history, regardless of state and transaction counts.
    hourly_totals = (
        hourly_counts.filter(week < 0).groupBy(week, slot).agg(F.sum(count)).collect()
    )
    weighted_total = (
        sum(_decay_weight(past_week) * n for past_week, _, n in hourly_totals) or 1.0
    )

    slot_counts = hourly_counts.groupBy("merchant_state", slot).agg(
        F.sum(when(week < 0, _decay_weight(week) * count)).alias("history"),
        F.sum(when(week == 0, count)).alias("actual_count"),
        F.sum(when(week == -1, count)).alias("week_earlier_count"),
    )
    state_totals = slot_counts.groupBy("merchant_state").agg(
        F.sum("history").alias("volume")
    )
    global_seasonality = posexplode(
        lit(_estimate_global_seasonality(hourly_totals))
    ).alias("slot", "common_share")
    share = expr(
        f"(history + {_SMOOTHING_ROWS} * common_share) / (volume + {_SMOOTHING_ROWS})"
    )
    state_volume = (
        _forecast_weekly_volume(hourly_totals, history_hours)
        * col("volume")
        / weighted_total
    )
    return (
        state_totals.filter("volume > 0")
        .select("*", global_seasonality)
        .join(slot_counts, ["merchant_state", "slot"], "left")
        .fillna(0)
        .select(
            "merchant_state",
            timestamp_seconds(slot.cast("long") * HOUR + origin).alias("hour_start"),
            "actual_count",
            (state_volume * share).alias("forecast_count"),
            "week_earlier_count",
        )
    )


def compute_forecast_rmse(forecast: DataFrame) -> Row:
    """Return the RMSE of the `forecast` and of the seasonal naive baseline, `week_earlier`."""
    return forecast.selectExpr(
        "sqrt(avg(pow(forecast_count - actual_count, 2))) AS forecast",
        "sqrt(avg(pow(week_earlier_count - actual_count, 2))) AS week_earlier",
    ).first()


def detect_anomalous_hours(forecast: DataFrame, min_z: float = 2) -> DataFrame:
    """Return the hours of a completed week whose counts were far above or below the forecast.

    The `z_score` uses a variance-stabilizing square root transform (Anscombe, 1948). A plain
    z-score would flag every overnight transaction in a low-volume state.
    """
    z_score = expr("2 * (sqrt(actual_count + 3 / 8) - sqrt(forecast_count + 3 / 8))")
    return forecast.withColumn("z_score", z_score).filter(F.abs("z_score") >= min_z)


def _aggregate_hourly_counts(
    transactions: DataFrame, origin: int, history_hours: int
) -> DataFrame:
    """Count rows per state, `week` (0 is the forecast week, -1 the previous) and hour of week."""
    hour = col("hour")
    return (
        with_valid_event_second(transactions.filter(all_non_empty("merchant_state")))
        .groupBy(
            "merchant_state", floor((col("event_second") - origin) / HOUR).alias("hour")
        )
        .count()
        .filter(hour.between(-history_hours, HOURS_PER_WEEK - 1))
        .withColumns(
            {"week": floor(hour / HOURS_PER_WEEK), "slot": pmod(hour, HOURS_PER_WEEK)}
        )
    )


def _decay_weight(week: Column | int) -> Column | float:
    return 0.5 ** (-week / _HALF_LIFE_WEEKS)


def _forecast_weekly_volume(hourly_totals: list[Row], history_hours: int) -> float:
    """Forecast next week's total by blending the weighted mean with the trend of recent full weeks."""
    weighted_weeks = (
        sum(_decay_weight(hour // HOURS_PER_WEEK) for hour in range(-history_hours, 0))
        / HOURS_PER_WEEK
    )
    mean = (
        sum(_decay_weight(week) * count for week, _, count in hourly_totals)
        / weighted_weeks
    )
    if history_hours < _TREND_WEEKS * HOURS_PER_WEEK:
        return mean
    recent_weeks = range(-_TREND_WEEKS, 0)
    totals = [
        sum(count for week, _, count in hourly_totals if week == target_week)
        for target_week in recent_weeks
    ]
    trend = max(linear_regression(recent_weeks, totals).intercept, 0.0)
    return fmean([trend, mean], weights=[sum(totals), _SMOOTHING_ROWS])


def _estimate_global_seasonality(hourly_totals: list[Row]) -> list[float]:
    """Return the hour-of-week shares across all states, smoothed towards the hour-of-day profile."""
    slot_counts = [0.0] * HOURS_PER_WEEK
    for week, slot, count in hourly_totals:
        slot_counts[slot] += _decay_weight(week) * count
    total = sum(slot_counts) or 1.0
    daily_profile = [sum(slot_counts[hour::24]) / total / 7 for hour in range(24)]
    return [
        (count + _SMOOTHING_ROWS * daily_profile[slot % 24]) / (total + _SMOOTHING_ROWS)
        for slot, count in enumerate(slot_counts)
    ]
