"""The team, game and player dimensions.

``sides`` are staged team rows, two per valid game; ``stat_lines`` are staged player box score rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from boxmart.functions.columns import alias_columns
from boxmart.functions.games import home_abbreviation, season_type
from boxmart.functions.seasons import season_id_year, season_label
from boxmart.operators.joins import lookup_join, hint_shuffle_hash
from boxmart.operators.ranks import latest_per_key
from boxmart.schemas import DIM_GAMES

GAME_ORDER = ("game_date", "game_id")


def teams(sides: DataFrame, standings: DataFrame) -> DataFrame:
    """Return one row per team that has played, with attributes from its latest game and latest standings."""
    return placed_teams(
        latest_per_key(team_sightings(sides), ["team_id"], GAME_ORDER), standings
    )


def team_sightings(sides: DataFrame) -> DataFrame:
    """Select each team's name and abbreviation per game."""
    return sides.selectExpr(
        "team_id",
        "game_date",
        "game_id",
        "team_name AS full_name",
        "team_abbreviation AS abbreviation",
    )


def placed_teams(latest_teams: DataFrame, standings: DataFrame) -> DataFrame:
    """Build the team dimension by joining each team's latest game row to its latest standings."""
    latest_standings = latest_per_key(
        standings.drop("ingested_at"), key=["team_id"], order=["season"]
    )
    return latest_teams.join(latest_standings, "team_id", "left").selectExpr(
        "team_id",
        "coalesce(team_name, full_name) AS team_name",
        "team_city",
        "full_name",
        "abbreviation",
        "conference",
        "division",
    )


@cache
def _is_home_side() -> Column:
    """Return whether the row's team is the matchup's home team, or null if no home team can be parsed."""
    return col("team_abbreviation") == home_abbreviation("matchup")


@cache
def _game_aggregates() -> dict[str, Column]:
    """Return the aggregates that reduce a game's team rows to one row. Conflicts resolve to the maximum value."""
    return {
        "game_date": F.max("game_date"),
        "first_year": F.max(season_id_year(col("season_id"))),
        "home_team_id": F.max(when(_is_home_side(), col("team_id"))),
        "away_team_id": F.max(when(~_is_home_side(), col("team_id"))),
    }


@cache
def _season_columns() -> dict[str, Column]:
    return {
        "season": season_label(col("first_year")),
        "season_type": season_type("game_id"),
    }


def _filter_identified_games(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.filter(
        "home_team_id IS NOT NULL AND away_team_id IS NOT NULL"
    ).withColumns(_season_columns())


def games(sides: DataFrame) -> DataFrame:
    """Return one row per game whose matchups identify both a home and an away team."""
    return _filter_identified_games(
        sides.groupBy("game_id").agg(*alias_columns(**_game_aggregates()))
    ).selectExpr(*DIM_GAMES.columns)


def join_sides_to_games(sides: DataFrame) -> DataFrame:
    """Return ``sides`` joined to ``games(sides)``, using a window so that only one scan and one shuffle are needed."""
    game_window = Window.partitionBy("game_id")
    return _filter_identified_games(
        sides.withColumns(
            {
                name: aggregate.over(game_window)
                for name, aggregate in _game_aggregates().items()
            }
        )
    )


def rejected_games(sides: DataFrame) -> DataFrame:
    """Return the staged games that ``games`` drops, with the rejection reason."""
    reason = expr("""CASE WHEN home_rows + away_rows + unparsed_rows = 1 THEN 'one_row'
                WHEN unparsed_rows > 0 THEN 'unparsed_matchup'
                WHEN home_rows = 0 THEN 'no_home'
                ELSE 'no_away' END""")
    return (
        sides.groupBy("game_id")
        .agg(
            count_if(_is_home_side()).alias("home_rows"),
            count_if(~_is_home_side()).alias("away_rows"),
            count_if(_is_home_side().isNull()).alias("unparsed_rows"),
        )
        .filter("home_rows = 0 OR away_rows = 0")
        .withColumn("reason", reason)
    )


def appearances(stat_lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Return the stat lines that have a matching team row, with its game date. Includes players who did not play."""
    return lookup_join(
        stat_lines,
        hint_shuffle_hash(sides.select("game_id", "team_id", "game_date")),
        ["game_id", "team_id"],
        "inner",
    )


def players(stat_lines: DataFrame, sides: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return one row per player with an appearance, taking name and team from the latest game to reflect trades.

    The position comes from the latest roster, because box scores only list positions for starters.
    """
    return positioned_players(
        latest_per_key(player_sightings(stat_lines, sides), ["player_id"], GAME_ORDER),
        rosters,
    )


def player_sightings(stat_lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Select each player's name and team per appearance."""
    return appearances(
        stat_lines.select(
            "game_id", "player_id", "team_id", "first_name", "family_name"
        ),
        sides,
    )


def positioned_players(latest_appearances: DataFrame, rosters: DataFrame) -> DataFrame:
    """Build the player dimension by joining each player's latest appearance to their latest roster position."""
    roster_entries = rosters.selectExpr(
        "player_id", "season", "~team_id AS least_team_last", "position"
    )
    positions = latest_per_key(
        roster_entries, key=["player_id"], order=["season", "least_team_last"]
    )
    return latest_appearances.join(positions, "player_id", "left").selectExpr(
        "player_id",
        "trim(concat_ws(' ', first_name, family_name)) AS player_name",
        "position",
        "team_id",
    )
