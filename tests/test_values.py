"""Tests for value parsing and normalization rules. All malformed inputs here are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from droveway.functions.dates import date_from_parts, date_from_text, file_year
from droveway.functions.livestock import (
    has_head_count,
    head_counts,
    herd,
    site_type,
    normalize_species,
)
from droveway.functions.numbers import clean_id, parse_coordinate, parse_integer_code
from droveway.functions.text import clean_text, fold, clean_and_fold_text
from droveway.schemas import LONG, schema
from tests.model import values
from tests.support import collect_column, dicts, table

NULL_LIKE_CASES = dict.fromkeys([None, "", " \t", "\xa0", "NaN", " none ", "NULL"])

CASES = {
    clean_text: {"\ta b\N{EM SPACE}\n": "a b", "nan nan": "nan nan", "0": "0"},
    clean_and_fold_text: {
        " PEÑÓN\xa0Ü": " penon u",
        "Bu\N{COMBINING ACUTE ACCENT}falo": "bufalo",
        "Straße Ø": "strasse o",
    },
    parse_integer_code: {
        "007": 7,
        " +12.9\xa0": 12,
        "-0.4": 0,
        "-3.9": -3,
        "1.23E+02": 123,
        "5.": 5,
        **dict.fromkeys(
            [
                "0." + "9" * 30,
                "1e-10000",
                "0e50",
                "0." + "9" * 21 + "e0",
                "0e" + "9" * 30,
            ],
            0,
        ),
        "-0." + "0" * 50 + "129e52": -12,
        **dict.fromkeys(
            ["4." + "9" * 40, "4" + "9" * 40 + "e-40", "499999." + "9" * 16 + "e-5"], 4
        ),
        **dict.fromkeys(["1e2147483647", "1e999999999", "1e" + "9" * 30]),
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            [
                "1" + "0" * 18,
                "1e18",
                "1e9999",
                "inf",
                "3,5",
                "12d",
                "RP-123",
                ".",
                "1 2",
                "١٢",
            ]
        ),
    },
    clean_id: {
        "0123.0": "123",
        "-0.0": "0",
        "0e99999999999": "0",
        "1e-10000": "0." + "0" * 9999 + "1",
        "1e-99999999999": "1e-99999999999",
        "1.234e2": "123.4",
        "1.23E+05": "123000",
        "1e-25": "0." + "0" * 24 + "1",
        "123456789012345678.0": "123456789012345678",
        "\t456\n": "456",
        **{
            unchanged: unchanged
            for unchanged in [
                "00123",
                "456.789",
                "1.00",
                "-100",
                "RP-7.0",
                "ABC.0",
                "1e18",
                "Gt-1",
            ]
        },
    },
    parse_coordinate: {
        "-1,5": -1.5,
        "2E-1": 0.2,
        "1e-10000": 0.0,
        "9" * 18 + ",5": 1e18,
        "1e18": None,
        "1\xa01,5": 11.5,
        **dict.fromkeys(["1.234,56", "1,234.56", "1 234,56", "\t1'234.56"], 1234.56),
        **dict.fromkeys(
            ["1,234,567", "--", "—", "4°5'N", "inf", "1e400", "1f", "0x1p3"]
        ),
    },
    date_from_text: {
        **dict.fromkeys(
            ["2024-03-04", " 2024-3-4\xa0", "4/3/2024", "04/03/2024"], date(2024, 3, 4)
        ),
        "0224-03-04": date(224, 3, 4),
        **dict.fromkeys(
            [
                "2023-02-29",
                "3/13/2024",
                "4/3/24",
                "2024",
                "2024-03-04T10:00",
                "0000-01-01",
            ]
        ),
    },
    site_type: {
        " predio\xa0": "FARM",
        "Concentración Ganadera": "COLLECTION_CENTER",
        "Exposición": "EXPOSICION",
    },
}


def apply_rule(spark, rule, inputs):
    df = table(
        spark,
        schema(["value"], row_id=LONG),
        ({"row_id": i, "value": v} for i, v in enumerate(inputs)),
    )
    return collect_column(
        df.selectExpr("row_id", f"{rule('value')} AS result"), "result"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES)
def test_known_values(spark, configure, rule, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CASES[rule] | NULL_LIKE_CASES
    assert dict(zip(cases, apply_rule(spark, rule, cases))) == cases


@pytest.mark.parametrize(
    ("rule", "model"),
    [
        (parse_integer_code, values.parse_integer),
        (clean_id, values.clean_id),
        (parse_coordinate, values.coordinate),
    ],
)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_numeric_parsing_matches_exact_arithmetic_model(spark, rule, model, rng):
    parts = [
        ["", " ", "\xa0"],
        ["", "", "-", "+"],
        ["", "0", "007", "12", "9" * 17],
        ["", ".", ".", ","],
    ]
    parts += [
        ["", "0", "00", "5", "1.5", "250"],
        ["", "", "e0", "E+02", "e-3", "e17", "x"],
        ["", "\t", "\n"],
    ]
    inputs = ["".join(map(rng.choice, parts)) for _ in range(300)]
    assert dict(zip(inputs, apply_rule(spark, rule, inputs))) == {
        text: model(text) for text in inputs
    }


def test_clean_id_is_idempotent(spark):
    cleaned = list(CASES[clean_id].values())
    assert apply_rule(spark, clean_id, cleaned) == cleaned


def test_normalize_species_applies_keyword_precedence(spark):
    cases = {
        "BÚFALINA": "bufalinos",
        "bufalina y bovina": "bovinos",
        " Equina": " equina",
    } | NULL_LIKE_CASES
    assert apply_rule(
        spark, lambda value: normalize_species(fold(value)), cases
    ) == list(cases.values())


def test_file_year_extracts_first_20xx_match(spark):
    cases = {
        "mov_2023_backup_2024.csv": "2023",
        "lote_120215.txt": "2021",
        "mov_1999.txt": "unknown",
    }
    assert apply_rule(spark, file_year, cases) == list(cases.values())


def test_date_from_parts_requires_valid_year_month_and_day(spark):
    parts = [
        (" 2024", "2", "29\xa0"),
        ("2023", "2", "29"),
        ("24", "1", "1"),
        ("2024", None, "5"),
        ("2024", "1.0", "5"),
    ]
    df = spark.createDataFrame(parts, "y string, m string, d string").selectExpr(
        date_from_parts("y", "m", "d")
    )
    assert [row[0] for row in df.collect()] == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_herd_keeps_zero_and_drops_invalid_counts(spark):
    count_cols = ["old_cows", "bulls", "calves"]
    df = table(
        spark,
        schema(count_cols),
        [
            dict(zip(count_cols, counts))
            for counts in [("3.9", "-2", "0"), ("x", "-1", "")]
        ],
    )
    result = df.selectExpr(
        herd(count_cols), head_counts(count_cols), has_head_count(count_cols)
    ).toDF("h", "n", "any")
    assert dicts(result) == [
        {
            "h": [{"label": "OLD COWS", "amount": 3}, {"label": "CALVES", "amount": 0}],
            "n": [3, 0],
            "any": True,
        },
        {"h": [], "n": [], "any": False},
    ]
