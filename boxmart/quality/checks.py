"""The 13 data quality checks, and queries that return the rows violating them.

Constraints identify invalid rows. Checks find data that satisfies the constraints but is inconsistent, such as
silent corruption from an unattended job. The ranges are deliberately wide: they are meant to catch calculation
errors, not outlier games.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    month,
    when,
)

from boxmart.functions.columns import flag_names
from boxmart.functions.games import in_scope
from boxmart.functions.metrics import PLAYERS_ON_COURT, to_fixed_point
from boxmart.operators.joins import union_by_name, hint_shuffle_hash
from boxmart.schemas import DIM_GAMES, PLAYER_FACTS, SHOT_COUNTS, STG_GAMES, TEAM_FACTS
from boxmart.sources.folder import TableSource

# Inclusive (min, max) range of plausible values for each metric.
RANGES = {
    "min": (0, 75),
    "true_shooting_pct": (0, 1.5),
    "pace": (80, 130),
    "off_rating": (70, 160),
    "def_rating": (70, 160),
}
THIN_ROSTER_THRESHOLD = 7
RECENT_DAYS = 7
STALE_AFTER_DAYS = 3
# Months without a full schedule, when stale data is only a warning.
OFF_SEASON_MONTHS = (6, 7, 8, 9, 10)

MIRROR_CHECK = "team_off_def_mirror"
THIN_ROSTER_CHECK = "team_game_thin_roster_recent"
FRESHNESS_CHECK = "warehouse_freshness"


def _format_range(column: str) -> str:
    return "{} to {}".format(*RANGES[column])


CHECK_DETAILS = {
    "player_points_reconcile": "lines whose points differ from what their made shots are worth",
    "player_impossible_shooting": "lines with more makes than attempts, or more threes than field goals",
    "player_minutes_range": f"lines with minutes outside {_format_range('min')}",
    "dnp_leaked_into_facts": "player facts without minutes, which pull averages down",
    "player_ts_pct_range": f"lines with true shooting outside {_format_range('true_shooting_pct')}",
    "team_pace_range": f"team facts with a pace outside {_format_range('pace')}",
    "team_rating_range": f"team facts with an offensive or defensive rating outside {_format_range('off_rating')}",
    MIRROR_CHECK: "defensive ratings that differ from the opponent's offensive rating",
    "team_rows_per_game": "games that have more or fewer than two team facts",
    "staging_not_transformed": "staged in-scope games that never reached the team facts",
    "team_game_below_five_players": f"sides that fielded fewer than {PLAYERS_ON_COURT} players",
    THIN_ROSTER_CHECK: f"sides of the last {RECENT_DAYS} days with at most {THIN_ROSTER_THRESHOLD} players, perhaps cut off",
    FRESHNESS_CHECK: f"1 if the newest game is more than {STALE_AFTER_DAYS} days old",
}


def _is_out_of_range(column: str) -> Column:
    return ~col(column).between(*RANGES[column])


@cache
def line_rules() -> dict[str, Column]:
    """Return the violation condition for each player fact check. Points must reconcile with made shots."""
    return {
        "player_points_reconcile": expr("pts <> 2L * fgm + fg3m + ftm"),
        "player_impossible_shooting": expr(
            "fgm > fga OR fg3m > least(fgm, fg3a) OR ftm > fta"
        ),
        "player_minutes_range": _is_out_of_range("min"),
        "dnp_leaked_into_facts": isnull("min"),
        "player_ts_pct_range": _is_out_of_range("true_shooting_pct"),
    }


@cache
def side_rules() -> dict[str, Column]:
    """Return the violation condition for each team fact check."""
    return {
        "team_pace_range": _is_out_of_range("pace"),
        "team_rating_range": _is_out_of_range("off_rating")
        | _is_out_of_range("def_rating"),
    }


def game_rules() -> dict[str, Column]:
    """Return the violation condition for each check on the output of ``count_rows_per_game``."""
    return {
        "team_rows_per_game": expr("dimension_rows > 0 AND fact_rows <> 2"),
        "staging_not_transformed": expr("staged_rows > 0 AND fact_rows = 0")
        & in_scope("game_id"),
    }


def roster_rules(run_date: date) -> dict[str, Column]:
    """Return the violation condition for each check on the output of ``aggregate_rosters``.

    Only recent thin rosters are flagged, so that the warning eventually clears.
    """
    is_recent = col("game_date") >= run_date - timedelta(days=RECENT_DAYS)
    return {
        "team_game_below_five_players": col("players") < PLAYERS_ON_COURT,
        THIN_ROSTER_CHECK: col("players").between(
            PLAYERS_ON_COURT, THIN_ROSTER_THRESHOLD
        )
        & is_recent,
    }


def is_stale(latest_game_date: Column, run_date: Column) -> Column:
    """Return whether the latest game is more than ``STALE_AFTER_DAYS`` days old, or false if there are no games."""
    return coalesce(datediff(run_date, latest_game_date) > STALE_AFTER_DAYS, lit(False))


def freshness_detail(latest_game_date: Column, run_date: Column) -> Column:
    """Build the freshness check's detail message, including the latest game's date and age."""
    age_days = datediff(run_date, latest_game_date)
    age_text = concat(
        lit("it is from "), latest_game_date, lit(", "), age_days, lit(" days ago")
    )
    return concat(
        lit(f"{CHECK_DETAILS[FRESHNESS_CHECK]}; "),
        coalesce(age_text, lit("there is none")),
    )


def severity(check_name: Column, run_date: Column) -> Column:
    """Return 'warning' for the thin roster check and the off-season freshness check, otherwise 'error'."""
    is_expected_gap = (check_name == FRESHNESS_CHECK) & month(run_date).isin(
        *OFF_SEASON_MONTHS
    )
    return when(
        (check_name == THIN_ROSTER_CHECK) | is_expected_gap, "warning"
    ).otherwise("error")


def count_rows_per_game(warehouse: TableSource, staging: TableSource) -> DataFrame:
    """Count each game's rows in staging, the game dimension and the team fact table."""
    sources = {
        "staged_rows": staging.read(STG_GAMES),
        "dimension_rows": warehouse.read(DIM_GAMES),
        "fact_rows": warehouse.read(TEAM_FACTS),
    }
    tagged_df = union_by_name(
        df.select("game_id", lit(1).alias(name)) for name, df in sources.items()
    )
    return tagged_df.groupBy("game_id").agg(
        *(count(name).alias(name) for name in sources)
    )


def aggregate_rosters(warehouse: TableSource, *aggregates: Column) -> DataFrame:
    """Aggregate player facts by game and team into a ``players`` count and any additional ``aggregates``."""
    by_team_game = warehouse.read(PLAYER_FACTS).groupBy("game_id", "team_id")
    return by_team_game.agg(
        F.max("game_date").alias("game_date"), count("*").alias("players"), *aggregates
    )


def _find_violations(
    df: DataFrame, rules: Mapping[str, Column], *columns: str
) -> DataFrame:
    flagged_df = df.select(explode(flag_names(**rules)).alias("check_name"), *columns)
    return flagged_df.filter("check_name IS NOT NULL")


def bad_lines(warehouse: TableSource) -> DataFrame:
    """Return player facts that fail a row-level check, with one row per failed check."""
    output_columns = [
        "game_id",
        "player_id",
        "team_id",
        "min",
        "pts",
        *SHOT_COUNTS,
        "true_shooting_pct",
    ]
    return _find_violations(warehouse.read(PLAYER_FACTS), line_rules(), *output_columns)


def implausible_sides(warehouse: TableSource) -> DataFrame:
    """Return team facts whose pace or ratings are out of range, with one row per failed check."""
    output_columns = [
        *TEAM_FACTS.key,
        "game_date",
        "possessions",
        "pace",
        "off_rating",
        "def_rating",
    ]
    return _find_violations(warehouse.read(TEAM_FACTS), side_rules(), *output_columns)


def unmirrored_ratings(warehouse: TableSource) -> DataFrame:
    """Return team facts whose defensive rating differs from the opponent's offensive rating by more than 0.01.

    Both ratings divide the same points by the same possessions, so this detects the two teams' estimates diverging.
    """
    facts_df = warehouse.read(TEAM_FACTS)
    opponents_df = facts_df.selectExpr(
        "game_id",
        "team_id AS opponent_id",
        "opponent_id AS other_opponent_id",
        "off_rating",
    )
    return (
        facts_df.select(*TEAM_FACTS.key, "def_rating")
        .join(hint_shuffle_hash(opponents_df), ["game_id", "opponent_id"])
        .filter(F.abs(to_fixed_point("def_rating") - to_fixed_point("off_rating")) > 1)
        .select(
            lit(MIRROR_CHECK).alias("check_name"),
            *TEAM_FACTS.key,
            "other_opponent_id",
            "def_rating",
            col("off_rating").alias("other_off_rating"),
        )
    )


def uncovered_games(warehouse: TableSource, staging: TableSource) -> DataFrame:
    """Return games without exactly two team fact rows, and staged in-scope games with none."""
    return _find_violations(
        count_rows_per_game(warehouse, staging),
        game_rules(),
        "game_id",
        "staged_rows",
        "fact_rows",
    )


def short_rosters(warehouse: TableSource, run_date: date) -> DataFrame:
    """Return team-games with fewer than five players, and recent ones whose box score may be truncated."""
    return _find_violations(
        aggregate_rosters(warehouse),
        roster_rules(run_date),
        "game_id",
        "team_id",
        "game_date",
        "players",
    )


def freshness_history(
    warehouse: TableSource, start_date: date, end_date: date
) -> DataFrame:
    """Replay the freshness check for each day in a date range, assuming each game was loaded on its game date."""
    games_df = warehouse.read(DIM_GAMES).filter(col("game_date") <= end_date)
    game_dates_df = games_df.select(
        greatest("game_date", lit(start_date)).alias("run_date"), "game_date"
    )
    offsets_df = games_df.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine_df = offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("run_date")
    )
    # The unpartitioned window holds only one row per requested day, regardless of the number of games.
    running_max_date = F.max(F.max("game_date")).over(Window.orderBy("run_date"))
    run_date = col("run_date")
    latest_game_date = col("newest_game")
    return (
        union_by_name([date_spine_df, game_dates_df])
        .filter(run_date <= end_date)
        .groupBy("run_date")
        .agg(running_max_date.alias("newest_game"))
        .select(
            run_date,
            latest_game_date,
            datediff(run_date, latest_game_date).cast("bigint").alias("age_days"),
            is_stale(latest_game_date, run_date).cast("bigint").alias("violations"),
            severity(lit(FRESHNESS_CHECK), run_date).alias("severity"),
        )
    )
