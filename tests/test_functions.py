"""Test column expressions against Python's csv, decimal and datetime modules."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import array, col, lit, rand, struct, to_csv, transform

from cardlake.functions.barrier import bind_once
from cardlake.functions.calendar import event_date, month_index_to_date, month_index
from cardlake.functions.csv_cells import (
    is_complete_part_file_row,
    split_part_file_line,
    split_source_line,
)
from cardlake.functions.money import amount_cents
from tests.comparing import collect_rows
from tests.made_up import create_df


def generate_random_strings(count: int, alphabet: str, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(count)]


def test_split_source_line_matches_csv_module(spark):
    texts = [
        *generate_random_strings(3000, '""",,aé \\', seed=1),
        '"' + 'long "" ' * 9000 + '",end',
    ]
    lines_df = create_df(spark, [(text,) for text in texts], "line STRING")
    for line, cells in collect_rows(
        lines_df.withColumn("cells", split_source_line(col("line")))
    ):
        assert cells == next(csv.reader(io.StringIO(line))), line


def test_split_part_file_line_round_trips_spark_csv(spark):
    values = list(
        zip(
            *(generate_random_strings(2000, '",a\\é', seed) for seed in (1, 2, 3)),
            strict=True,
        )
    )
    line = to_csv(struct("a", "b", "c"))
    df = create_df(spark, values, "a STRING, b STRING, c STRING").select(
        array("a", "b", "c"),
        split_part_file_line(line),
        is_complete_part_file_row(line, 3),
    )
    for original, parsed, is_complete in collect_rows(df):
        assert parsed == original and is_complete


def test_complete_row_requires_expected_field_count_and_closed_quotes(spark):
    cases = {
        "a,b": True,
        ",": True,
        '"a,b",c': True,
        'a"b,c': True,
        "a": False,
        "a,b,": False,
        'a,"b': False,
        r'a,"b\"': False,
    }
    lines_df = create_df(spark, [(line,) for line in cases], "line STRING")
    assert (
        dict(
            collect_rows(
                lines_df.select("line", is_complete_part_file_row(col("line"), 2))
            )
        )
        == cases
    )


def test_amount_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    amounts = [
        1.005,
        -2.675,
        0.004,
        0.005,
        1e15 + 0.125,
        123456789012.345,
        0.1 + 0.2,
        -0.0,
    ]
    amounts += [round(rng.uniform(-999, 999), rng.randint(2, 3)) for _ in range(3000)]
    df = create_df(spark, [(amount,) for amount in amounts], "amount DOUBLE")
    for amount, cents in collect_rows(df.select("amount", amount_cents())):
        assert cents == (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP), amount


def test_event_date_validates_calendar_dates(spark):
    def expected_date(year: int, month: int, day: int) -> date | None:
        try:
            return date(year, month, day) if year >= 1000 else None
        except ValueError:
            return None

    years = (999, 1000, 1900, 2000, 2023, 2024, 9999, 10_000)
    date_parts = [
        (y, m, d) for y in years for m in range(14) for d in (0, 1, 28, 29, 30, 31, 32)
    ]
    df = create_df(spark, date_parts, "year INT, month INT, day INT").withColumn(
        "date", event_date()
    )
    assert collect_rows(df) == [(*parts, expected_date(*parts)) for parts in date_parts]


def test_month_index_crosses_year_boundary():
    assert month_index_to_date(month_index(date(2023, 12, 31)) + 1) == date(2024, 1, 1)


def test_bind_once_reuses_value_for_every_array_element(spark):
    repeated = bind_once(
        rand(), lambda value: transform(lit([1, 2, 3]), lambda _: value)
    )
    (result,) = spark.range(1).select(repeated).first()
    assert len(result) == 3 and len(set(result)) == 1
