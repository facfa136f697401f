"""Tests for the column functions. The malformed inputs are synthetic."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from squadledger.functions import continents, csv_text, money, text, times
from tests.support import by_hand
from tests.support.settings import changed_settings
from tests.support.tables import frame


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, df.select(column_fn("value")).toArrow().column(0).to_pylist())
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount(spark, ansi):
    expected = {
        "€7.5M": "7500000.00",
        "-€3K": "-3000.00",
        "€1,250": "1250.00",
        " € 2.6M ": "2600000.00",
        "225K €": "225000.00",
        "€999999999.999M": "999999999999000.00",
        "€1.0005K": "1000.50",
        "€0.005": "0.01",
        "-€0.005": "-0.01",
        "€0.00" + "4" + "9" * 60: "0.00",
        "0" * 60 + "1K": "1000.00",
        "€9999999999999999.994": "9999999999999999.99",
    }
    invalid_values = [
        None,
        "",
        "€",
        "€5k",
        "EUR 5K",
        "€1K-€2K",
        "5.",
        ".5",
        "1E3",
        "5MK",
        "9" * 60,
    ]
    invalid_values += ["€9999999999999999.995", "€10000000000M"]
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, money.parse_amount, [*expected, *invalid_values])
    assert parsed == {k: Decimal(v) for k, v in expected.items()} | dict.fromkeys(
        invalid_values
    )


def test_integer_amounts_are_exact_on_fast_path(spark):
    rng = random.Random(4)
    integer_parts = [rng.randrange(10 ** rng.randint(1, 9)) for _ in range(9_000)]
    values = [
        f"€{integer_part}.{rng.randrange(1_000)}{unit}"
        for integer_part in integer_parts
        for unit in "MK"
    ]
    assert evaluate(spark, money.parse_amount, values) == {
        v: by_hand.amount(v) for v in values
    }


def test_parse_legacy_amount_drops_decimal_point_and_sign(spark):
    expected = {"€2.5M": 25_000_000, "-€3K": 3_000, "1.2.3": 123, "€1K-€2K": None}
    assert evaluate(spark, money.parse_legacy_amount, list(expected)) == expected


def test_parse_number(spark):
    expected = {"24": 24, " 2 4\v": 24, "007": 7, "9" * 9: 999_999_999}
    expected |= dict.fromkeys([None, "", "-1", "71+2", "1" * 10, "٢٤", "24 ", "24 "])
    assert evaluate(spark, text.parse_number, list(expected)) == expected


def test_fold_preserves_accents_and_non_breaking_spaces(spark):
    expected = {" FC ORÉ\t": "fcoré", "A B": "a b", " \r\n\v\f": "", None: None}
    assert evaluate(spark, text.fold, list(expected)) == expected


def test_collapse_whitespace_keeps_single_inner_spaces(spark):
    expected = {"\t FC \n Oré ": "FC Oré", " ": "", " A": " A"}
    assert evaluate(spark, text.collapse_whitespace, list(expected)) == expected


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (money.parse_amount, by_hand.amount),
        (text.parse_number, by_hand.number),
        (text.fold, by_hand.fold),
    ],
)
def test_matches_python_reference_on_random_text(spark, function, rule):
    rng = random.Random(1)
    tokens = [*"0123459..-MK€€, \t\vkÉ \u0085", "99999999", "🥅"]
    values = ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(20_000)]
    assert evaluate(spark, function, values) == {value: rule(value) for value in values}


def test_continent_codes_and_groups(spark):
    codes = {" EU'": "EU", "na": "na", "' ": None, None: None}
    assert evaluate(spark, continents.continent_code, list(codes)) == codes
    groups = {"SA": "America", "NA": "America", "EU": "EU", None: None}
    assert evaluate(spark, continents.continent_group, list(groups)) == groups


def test_utc_date_ignores_session_time_zone(spark, cluster_like):
    expected = {
        datetime(2024, 1, 31, 23, 59, 59, 999_999, timezone.utc): date(2024, 1, 31),
        datetime(2024, 2, 1, tzinfo=timezone.utc): date(2024, 2, 1),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc): date(1969, 12, 31),
        datetime(9999, 12, 30, 23, 59, 59, 999_999, timezone.utc): date(9999, 12, 30),
    }
    assert evaluate(spark, times.utc_date, list(expected), "timestamp") == expected


def test_split_fields(spark):
    long_field = 'x\\",' * 50_000
    expected = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","",c': ["a,b", "", "c"],
        ',"say \\"hi\\", go",': ["", 'say "hi", go', ""],
        'a,"cut, off': ["a", "cut, off"],
        'a "b",c': ['a "b"', "c"],
        '"': [""],
        f'"{long_field}",z': ['x",' * 50_000, "z"],
    }
    assert evaluate(spark, csv_text.split_fields, list(expected)) == expected


def test_split_lines(spark):
    expected = {"﻿a\r\n\nb﻿\n": ["a", "", "b﻿", ""], "": [""], None: None}
    assert evaluate(spark, csv_text.split_lines, list(expected)) == expected


def test_first_line_matches_first_non_blank_line_of_full_split(spark):
    rng = random.Random(5)
    tokens = [*"a, \t\v\n\n\r\ufeff\u0085", "\r\n"]
    contents = [
        "".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    contents.append("\n \r\n" * 100_000 + "a" * 100_000)
    first_lines = evaluate(spark, csv_text.first_line, contents)
    line_numbers = evaluate(spark, csv_text.first_line_no, contents)
    for content, lines in evaluate(spark, csv_text.split_lines, contents).items():
        non_blank = [
            (line_no, line)
            for line_no, line in enumerate(lines, 1)
            if by_hand.remove_whitespace(line)
        ]
        assert (
            (line_numbers[content], first_lines[content]) == non_blank[0]
            if non_blank
            else first_lines[content] is None
        )


def test_numeric_sort_key_preserves_update_order(spark):
    timestamps = [
        None,
        *(datetime(year, 1, 2, tzinfo=timezone.utc) for year in (1, 1969, 9999)),
    ]
    timestamps.append(timestamps[-1].replace(microsecond=1))
    updates = [
        (timestamp, n) for timestamp in timestamps for n in (-(2**63), -1, 0, 2**63 - 1)
    ]
    df = frame(spark, updates, "issued_at timestamp, update_id long")
    sort_keys = [key for (key,) in df.select(times.numeric_update_sort_key()).collect()]
    assert sort_keys == sorted(set(sort_keys))
