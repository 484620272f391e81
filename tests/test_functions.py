import random
from datetime import date, datetime
from fractions import Fraction

import pytest

from tests import by_hand, messy
from tests.helpers import collect_rows, utc
from viewledger.functions.buckets import DURATION_BUCKETS, SIZE_BUCKETS
from viewledger.functions.dates import (
    completed_years,
    is_recent,
    timestamp_literal,
    utc_date,
    utc_hour,
)
from viewledger.functions.parsing import (
    parse_count,
    parse_duration,
    parse_instant,
    parse_instant_date,
)
from viewledger.functions.scores import ratio, rounded_mean
from viewledger.session import create_small_dataframe


def evaluate(spark, column, data_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(column.alias("y")))]


@pytest.mark.parametrize(
    ("parse", "convert", "samples"),
    [
        (parse_count, by_hand.count, [*messy.COUNTS, "9" * 18, "-" + "9" * 18]),
        (parse_instant, by_hand.instant, messy.INSTANTS),
        (parse_instant_date, by_hand.CONVERTERS["channel_start_date"], messy.INSTANTS),
        (
            parse_duration,
            by_hand.duration,
            [*messy.DURATIONS, "PT48S", "P1DT2H", f"PT{'0' * 30}5S", f"P{'9' * 400}W"],
        ),
    ],
)
def test_parsers_match_python_reference_on_fuzzed_input(spark, parse, convert, samples):
    rng = random.Random(0)

    def mutate(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice([*"0123456789 +-.:TZPWDHMS\n", ""])
            + text[index + rng.randrange(2) :]
        )

    def reference_parse(text):
        try:
            return None if text is None else convert(text)
        except ValueError:
            return None

    texts = samples + [
        mutate(text) for text in samples if text is not None for _ in range(150)
    ]
    assert evaluate(spark, parse("x"), "string", texts) == [
        reference_parse(text) for text in texts
    ]


def test_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [
        (29, 2000),
        (-29, 2000),
        (29, -2000),
        (49_999_996, 10**11),
        (2**63 - 1, 1),
        (1, 2**63 - 1),
        (0, 5),
    ]
    pairs += [
        (base * scale + offset, 2000 * scale)
        for base in (1, 777)
        for scale in (7, 10**11)
        for offset in (-1, 0, 1)
    ]
    pairs += [
        (rng.randrange(-(10**9), 10**9), rng.randrange(1, 10**10)) for _ in range(300)
    ]

    def reference_ratio(numerator, denominator):
        thousandths = int(abs(Fraction(numerator, denominator)) * 1000 + Fraction(1, 2))
        return thousandths / 1000 * (1 if numerator * denominator >= 0 else -1)

    actual = (
        create_small_dataframe(spark, pairs, "a bigint, b bigint")
        .select(ratio("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [reference_ratio(*pair) for pair in pairs]


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, ratio("1", "x"), "bigint", [0, None, 8]) == [
        None,
        None,
        0.125,
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([2, 3, None], 3), ([-2, -3], -3), ([2, 2, 3], 2), ([None], None)],
)
def test_rounded_mean(spark, values, mean):
    assert evaluate(spark, rounded_mean("x"), "bigint", values) == [mean]


def test_completed_years_truncates_towards_zero(spark):
    start_dates = [
        date(2024, 2, 29),
        date(2024, 2, 28),
        date(2025, 3, 1),
        date(2027, 2, 27),
        date(2027, 2, 28),
        None,
    ]
    assert evaluate(
        spark, completed_years("x", date(2026, 2, 28)), "date", start_dates
    ) == [1, 2, 0, 0, -1, None]


def test_is_recent_excludes_midnight_thirty_days_earlier(spark):
    timestamps = [utc(2026, 1, 29), utc(2026, 1, 29, 0, 0, 0, 1)]
    assert evaluate(
        spark, is_recent("x", date(2026, 2, 28)), "timestamp", timestamps
    ) == [False, True]


def test_dates_and_hours_use_utc(spark):
    timestamps = [
        utc(2026, 3, 1),
        utc(2026, 2, 28, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate(spark, utc_date("x"), "timestamp", timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert evaluate(spark, utc_hour("x"), "timestamp", timestamps) == [0, 23, 23]
    assert timestamp_literal(datetime(2026, 3, 1, 14)) == timestamp_literal(
        utc(2026, 3, 1, 14)
    )


def test_bucket_upper_bounds_are_exclusive_and_null_maps_to_last_bucket(spark):
    duration_labels = evaluate(
        spark, DURATION_BUCKETS.of("x"), "int", [179, 180, 1799, 1800, None]
    )
    assert duration_labels == ["0-3 min", "3-7 min", "15-30 min", "30+ min", "30+ min"]
    assert (
        evaluate(spark, SIZE_BUCKETS.of("x"), "bigint", [999_999, 10**6, 10**7, None])
        == SIZE_BUCKETS.labels
    )
