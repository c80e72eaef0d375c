import random
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

from tallyworks.functions.arithmetic import money, percentage, ratio
from tallyworks.functions.parsing import is_day_first_date, parse, parse_mixed_timestamp
from tallyworks.functions.text import quoted_col, strip, title_case
from tallyworks.sources.literal import create_literal_df
from tests.support import collect_tuples


def apply_to_texts(spark, transform, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_tuples(df.select("text", transform(F.col("text")))))


def test_title_case_matches_python_str_title(spark):
    rng = random.Random(1)
    names = {
        "".join(rng.choices("aBzÉüЖд -'_4\t语$\\", k=rng.randrange(9)))
        for _ in range(2000)
    }
    assert apply_to_texts(spark, title_case, names) == {
        name: name.title() for name in names
    }


def test_title_case_preserves_length_and_is_idempotent(spark):
    letters = [
        c
        for c in map(chr, range(0x1F000))
        if unicodedata.category(c) in ("Lu", "Ll", "Lt")
    ]
    names = [f"{letter}{letter} {letter}a-A{letter}b" for letter in letters]
    first_pass = apply_to_texts(spark, title_case, [*names, "DİŞ", "ŉa", "ΟΔΟΣ ßx"])
    assert all(
        len(name) == len(title_cased) for name, title_cased in first_pass.items()
    )
    assert apply_to_texts(spark, title_case, first_pass.values()) == {
        name: name for name in first_pass.values()
    }
    assert [first_pass[name] for name in ("DİŞ", "ŉa", "ΟΔΟΣ ßx")] == [
        "Diş",
        "ŉa",
        "Οδος ßx",
    ]


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    padding = "\t\n\v\f\r" + "".join(
        filter(str.isspace, map(chr, range(0x20, 0x10000)))
    )
    expected = {f"{padding}a \tb{padding}": "a \tb", padding: "", None: None}
    assert apply_to_texts(spark, strip, expected) == expected


def test_quoted_col_escapes_dots_and_backticks(spark):
    assert collect_tuples(spark.range(1).toDF("a.`b").select(quoted_col("a.`b"))) == [
        (0,)
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {" 7 ": 7, "+7": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5},
            ["2147483648", "7.0", "1e2", "\t7", "7\n", "- 7", "٧", "45%"],
        ),
        (
            DecimalType(5, 2),
            {
                "59.995": Decimal("60.00"),
                "-0.005": Decimal("-0.01"),
                ".5": Decimal("0.50"),
                "0.004" + "9" * 50: Decimal("0.00"),
            },
            ["999.995", "7250", "71,5", "1e1", ".", "1.2.3", "9" * 50],
        ),
        (
            DoubleType(),
            {"1.5e3": 1500.0, " 2 ": 2.0},
            ["1d", "NaN", "Infinity", "0x1p3"],
        ),
        (
            DateType(),
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2023-02-29", "2024", "2024-1-1", "2024-01-01 10:00:00", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {
                "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-03-09": datetime(2025, 3, 9),
            },
            [
                "2025-03-09 02:30",
                "2025-03-09 02:30:00Z",
                "2025-03-09 23:59:60",
                "10:00:00",
            ],
        ),
    ],
    ids=["int", "decimal", "double", "date", "timestamp"],
)
def test_parse_is_strict(spark, ansi, data_type, readable, unreadable):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {**readable, **dict.fromkeys([*unreadable, None, "", " "])}
    assert (
        apply_to_texts(session, lambda column: parse(column, data_type), expected)
        == expected
    )


def test_mixed_timestamps_are_parsed_day_first_without_timezone(spark):
    expected = {
        "05-01-2024": datetime(2024, 1, 5),
        "\t2024-01-05\xa0": datetime(2024, 1, 5),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2025-03-09 02:30:00\n": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["31-02-2025", "11-27-2024", "5-1-2024", "00-00-0000", "", None]
        ),
        **dict.fromkeys(
            ["2024-01-05T10:00:00", "05-01-2024 10:00:00", "2024-01-05 24:00:00"]
        ),
    }
    assert apply_to_texts(spark, parse_mixed_timestamp, expected) == expected


def test_is_day_first_date_requires_valid_calendar_date(spark):
    expected = {" 05-01-2024": True, "31-02-2025": False, "2024-01-05": False}
    assert apply_to_texts(spark, is_day_first_date, expected) == expected


@pytest.mark.parametrize("places", [0, 1, 2, 6])
def test_ratio_rounds_the_exact_quotient(spark, places):
    cases = [
        (Decimal(n), Decimal(d))
        for n in range(-40, 41)
        for d in (-160, -8, 3, 7, 32, 400)
    ]
    cases += [
        (Decimal(125 * 10**15 - 1), Decimal(10**18)),
        (Decimal(10**14), Decimal("0.000003")),
        (Decimal("0.000001"), Decimal(2)),
    ]
    df = create_literal_df(spark, cases, "n decimal(38,6), d decimal(38,6)")
    with localcontext(prec=80):
        expected = [
            ((n / d).quantize(Decimal(10) ** -places, ROUND_HALF_UP),) for n, d in cases
        ]
    assert collect_tuples(df.select(ratio(F.col("n"), F.col("d"), places))) == expected


def test_percentage_rounds_ties_without_float_error_and_handles_division_by_zero(spark):
    df = create_literal_df(
        spark, [(23, 160), (1, 32), (1, 0), (None, 1)], "n bigint, d bigint"
    )
    percentages_df = df.select(percentage(F.col("n"), F.col("d")))
    assert collect_tuples(percentages_df) == [(14.38,), (3.13,), (None,), (None,)]


def test_money_rounds_half_away_from_zero(spark):
    df = create_literal_df(
        spark, [(Decimal("1.005"),), (Decimal("-1.005"),)], "amount decimal(9,3)"
    )
    assert collect_tuples(df.select(money("amount"))) == [(1.01,), (-1.01,)]
