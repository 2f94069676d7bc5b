"""Tests for column functions: text normalization, decoding, dates, percentages and fees."""

import random
import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import lit

from advancebook.functions.credit import STANDARD_FEES, FeeSchedule, clean_tax_id
from advancebook.functions.dates import (
    month_name,
    calendar_months_between,
    parse_date,
    utc_day,
)
from advancebook.functions.money import percentage, sum_amounts
from advancebook.functions.text import (
    ACCENTED_LETTERS,
    decode_windows_1252,
    fold,
    words,
)
from tests.awkward import EDGE_CASE_DATES
from tests.support import frame, utc_timestamp, settings, collect_rows


def apply(spark, data_type, values, column_fn):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn("value")))]


def test_fold_only_strips_accents_and_uppercases(spark):
    cases = {
        "Martínez": "MARTINEZ",
        " peña ": " PENA ",
        "øæ’": "ØÆ’",
        "": "",
        None: None,
    }
    assert apply(spark, "string", cases, fold) == list(cases.values())


def test_fold_covers_all_58_accented_letters(spark):
    base_letters = [
        unicodedata.name(letter).split(" WITH ")[0][-1] for letter in ACCENTED_LETTERS
    ]
    assert len(base_letters) == 58
    assert apply(spark, "string", ACCENTED_LETTERS, fold) == base_letters


def test_words_extracts_alphanumeric_tokens(spark):
    cases = {"D’León-2b, josé": ["D", "LEON", "2B", "JOSE"], "?": []}
    assert apply(spark, "string", cases, words) == list(cases.values())


def test_undefined_windows_1252_bytes_decode_to_same_code_point(spark):
    cases = {
        b"Pe\xf1a": "Peña",
        b"\x80\x92\x9f": "€’Ÿ",
        b"\x81\x8d\x9d": "\x81\x8d\x9d",
    }
    assert apply(spark, "binary", cases, decode_windows_1252) == list(cases.values())


def test_parse_date_accepts_valid_dates_and_rejects_invalid_dates(spark):
    def parse_expected_date(text):
        match = re.fullmatch(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *", text or "")
        try:
            return match and date(*map(int, reversed(match.groups())))
        except ValueError:
            return None

    years = ("0000", "0001", "1500", "1900", "2000", "2021")
    date_strings = [
        f"{day}/{month}/{year}"
        for day in range(33)
        for month in range(14)
        for year in years
    ]
    date_strings += [*EDGE_CASE_DATES, None]
    assert apply(spark, "string", date_strings, parse_date) == [
        parse_expected_date(text) for text in date_strings
    ]


def test_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        utc_timestamp("2022-04-01 23:59:59.999999"),
        utc_timestamp("1969-12-31 23:59:59.500"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert apply(spark, "timestamp", timestamps, utc_day) == [
            date(2022, 4, 1),
            date(1969, 12, 31),
        ]
        assert apply(spark, "int", [1, 12, None], month_name) == [
            "January",
            "December",
            None,
        ]


def test_calendar_months_between_ignores_day_of_month(spark):
    end_dates = [date(2021, 1, 1), date(2021, 2, 1), date(2020, 12, 31)]
    start_date = lit(date(2021, 1, 31))
    assert apply(
        spark,
        "date",
        end_dates,
        lambda end_date: calendar_months_between(start_date, end_date),
    ) == [0, 1, -1]


def test_sum_amounts_is_exact_beyond_64_bits_and_for_negative_amounts(spark):
    max_amount = Decimal("9999999999999.99")
    groups = {
        "huge": [max_amount] * 20_000,
        "negative": [
            -max_amount,
            Decimal("-0.01"),
            Decimal("10485.76"),
            Decimal("-10485.77"),
        ],
        "null": [None],
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    totals_df = (
        frame(spark, "name string, a decimal(15,2)", rows)
        .groupBy("name")
        .agg(sum_amounts("a"))
    )
    assert dict(collect_rows(totals_df)) == {
        name: sum(filter(None, amounts)) for name, amounts in groups.items()
    }


def test_percentage_avoids_double_rounding(spark):
    rng = random.Random(3)
    cents = [
        (rng.randint(-(10**9), 10**9), rng.randint(1, 10**9)) for _ in range(20_000)
    ]
    cents += [
        (1, 2 * 10**8),
        (-1, 2 * 10**8),
        (10**14 - 1, 2 * 10**22),
        (10**24, -(10**23)),
    ]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    unrounded = [
        Context(prec=60).divide(numerator * 100, denominator)
        for numerator, denominator in pairs
    ]
    expected = [
        (value.quantize(Decimal("1e-6"), ROUND_HALF_UP),) for value in unrounded
    ]
    df = frame(
        spark, "a decimal(25,2), b decimal(25,2)", [*pairs, (Decimal(1), Decimal(0))]
    )
    assert collect_rows(df.select(percentage("a", "b"))) == [*expected, (None,)]


def test_fee_changes_on_effective_date_and_null_date_uses_old_fee(spark):
    dates = [date(2021, 5, 14), date(2021, 5, 15), None]
    assert apply(spark, "date", dates, STANDARD_FEES.fee) == [50, 75, 50]
    custom_fees = FeeSchedule(date(2021, 5, 14), Decimal("9.50"), Decimal(12))
    assert apply(spark, "date", dates, custom_fees.fee) == [12, 12, Decimal("9.50")]


def test_clean_tax_id_removes_only_quotes_and_spaces(spark):
    cases = {
        '"ACM 01 ab1" ': "ACM01ab1",
        "A-\tB\xa0": "A-\tB\xa0",
        '" "': "",
        None: None,
    }
    assert apply(spark, "string", cases, clean_tax_id) == list(cases.values())
