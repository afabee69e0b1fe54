from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, explode, lit

from boxmart.functions import games, metrics, seasons, text


@pytest.fixture
def check(spark):
    """Return a helper that tests a column function against ``{input: expected}`` cases.

    Inputs are cast to the given Spark data type first.
    """

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        inputs = array(*(lit(value).cast(data_type) for value in cases))
        result_df = spark.range(1).select(explode(inputs)).select(column_fn(col("col")))
        assert dict(zip(cases, result_df.toArrow().column(0).to_pylist())) == cases

    return assert_cases


def test_decimal_minutes_parses_clock_format_and_rejects_decimals(check):
    valid = {
        "00:00": 0.0,
        "12:30": 12.5,
        "26:41": 26.683,
        "47:59": 47.983,
        "24": 24.0,
        "-1:30": -0.5,
    }
    extreme = {"118:45": 118.75, "1:999": 17.65, "999999999:999999999": 1016666665.65}
    invalid = [
        "19.52",
        "--",
        "",
        " 5:00",
        "5:",
        ":5",
        "1:2:3",
        "+5:00",
        "5:-1",
        "5:00\n",
        "٥",
        "1" * 10,
        None,
    ]
    check(metrics.decimal_minutes, valid | extreme | dict.fromkeys(invalid))


def test_safe_divide_rounds_half_away_from_zero(check):
    def expected_ratio(numerator: int) -> float:
        return float(
            (Decimal(numerator) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    cases = {
        numerator: expected_ratio(numerator)
        for numerator in [*range(-250, 250), 2**40 + 1]
    }
    check(
        lambda numerator: metrics.safe_divide(numerator, lit(200).cast("bigint"), 2),
        cases,
        "bigint",
    )


def test_safe_divide_returns_null_unless_denominator_is_positive(check):
    check(
        lambda denominator: metrics.safe_divide(lit(1), denominator),
        {4: 0.25, 0: None, -4: None, None: None},
        "int",
    )


def test_game_types_and_scope(check):
    ids = [
        "0012500001",
        "0022500001",
        "0032500001",
        "0042500001",
        "0052500001",
        "0062500001",
        "0992500001",
    ]
    types = [
        "preseason",
        "regular",
        "allstar",
        "playoffs",
        "playin",
        "nba_cup_final",
        "unknown_099",
    ]
    check(games.game_type, dict(zip(ids, types)))
    check(games.in_scope, dict(zip(ids, [False, True, False, True, True, True, False])))
    check(
        games.season_type,
        {"0012500001": "unknown", "0042500001": "playoffs", "22500001": "unknown"},
    )


def test_home_team_is_parsed_from_matchup_format(check):
    cases = {
        "A vs. B": "A",
        "B @ A": "A",
        "B @ A @ C": "A",
        "A @ X vs. B": "A @ X",
        "A v B": None,
        "": None,
    }
    check(games.home_abbreviation, cases)
    split_cases = {
        " A vs. B\t": ["A", "B"],
        "B @ A": ["A", "B"],
        "B @ A @ C": [None, None],
        "A vsX B": [None, None],
    }
    check(lambda matchup: array(*games.split_matchup(matchup)), split_cases)


def test_season_ids_are_converted_to_labels(check):
    cases = {
        "22025": "2025-26",
        "42008": "2008-09",
        "22099": "2099-00",
        "2025-26": None,
        "2202": None,
    }
    check(
        lambda season_id: seasons.season_label(seasons.season_id_year(season_id)), cases
    )


def test_seasons_start_in_october(check):
    cases = {
        date(2025, 10, 1): "2025-26",
        date(2026, 1, 1): "2025-26",
        date(2026, 9, 30): "2025-26",
        date(2026, 10, 1): "2026-27",
        date(2100, 1, 1): "2099-00",
    }
    check(seasons.season_of, cases, "date")
    assert {day: seasons.season_for_date(day) for day in cases} == cases


def test_utc_hour_ignores_session_time_zone(check, settings):
    settings("spark.sql.session.timeZone", "Asia/Kolkata")
    check(
        seasons.utc_hour,
        {"2026-04-09 10:20:00Z": datetime(2026, 4, 9, 10, tzinfo=UTC)},
        "timestamp",
    )


def test_cleaning_trims_whitespace_and_preserves_zero(check):
    blank_cases = dict.fromkeys(["", "   ", "\t", text.WHITE_SPACE, None])
    check(text.cleaned, blank_cases | {"  a B\xa0\n": "a B", "0": "0", "​x": "​x"})


@pytest.mark.parametrize(
    ("kind", "fitting", "others"),
    [
        (
            "int",
            {"0": 0, "\xa0-7 ": -7, "12.0": 12, "1e2": 100},
            ["12.5", "n/a", "2147483648", "true", ""],
        ),
        ("bigint", {"7300000001": 7300000001}, ["9223372036854775808", "1,000", "٥"]),
        (
            "double",
            {"0": 0.0, " -3.5": -3.5, "1E3": 1000.0},
            ["NaN", "Infinity", "1e999", "1d", "n/a"],
        ),
        (
            "date",
            {" 2026-01-15": date(2026, 1, 15)},
            ["2026", "2026-02-30", "15.01.2026", "2026-01-15 x"],
        ),
        ("string", {" 00 ": "00"}, ["\t"]),
    ],
)
def test_strict_cast_converts_valid_values_and_nulls_invalid_ones(
    check, kind, fitting, others
):
    check(lambda value: text.strict_cast(value, kind), fitting | dict.fromkeys(others))
