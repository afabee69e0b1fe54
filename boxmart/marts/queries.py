"""Report queries that run directly on a folder of staging tables, without a persisted warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxmart.marts import distributions, league, pages, players, teams
from boxmart.marts.form import FORM_GAMES
from boxmart.schemas import DIM_TEAMS, STG_TEAMS, TEAM_FACTS
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store
from boxmart.warehouse.star import derive_star_schema


def teams_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all teams, numbered in name order."""
    return teams.listing(derive_star_schema(spark, data_dir))


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record, scoring, ratings and pace by season type."""
    return teams.summary(derive_star_schema(spark, data_dir))


def team_game_log(
    spark: SparkSession,
    data_dir: str,
    window: int = FORM_GAMES,
    team_id: int | None = None,
) -> DataFrame:
    """Return game logs for one or all teams, with rolling ratings and pace and a running win percentage."""
    return teams.game_log(derive_star_schema(spark, data_dir), window, team_id)


def team_home_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away splits by season type."""
    return teams.venue_splits(derive_star_schema(spark, data_dir))


def team_log_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team game logs with venue, result and score formatted for display."""
    return teams.log_display(derive_star_schema(spark, data_dir))


def team_season_to_date(
    spark: SparkSession, data_dir: str, window: int = FORM_GAMES
) -> DataFrame:
    """Return each team's season-to-date record, streak and rolling form after each game."""
    return teams.season_to_date(derive_star_schema(spark, data_dir), window)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head stats for every pair of teams that have played each other."""
    return teams.head_to_head(derive_star_schema(spark, data_dir))


def net_rating_vs_playoff_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's regular-season splits against playoff and non-playoff opponents."""
    return teams.against_playoff_teams(derive_star_schema(spark, data_dir))


def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season standings with conference and division ranks."""
    return teams.standings(
        derive_star_schema(spark, data_dir), Folder(spark, data_dir).read(STG_TEAMS)
    )


def players_list(
    spark: SparkSession, data_dir: str, min_games: int = players.MIN_GAMES
) -> DataFrame:
    """List players with at least ``min_games`` games, with their current team, scoring average and label."""
    return players.listing(derive_star_schema(spark, data_dir), min_games)


def leading_scorer(
    spark: SparkSession, data_dir: str, min_games: int = players.MIN_GAMES
) -> DataFrame:
    """Return the player with the highest scoring average among those with at least ``min_games`` games."""
    return players.leading_scorer(players_list(spark, data_dir, min_games))


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's per-game averages and shooting totals by season type."""
    return players.summary(derive_star_schema(spark, data_dir))


def player_game_log(
    spark: SparkSession,
    data_dir: str,
    window: int = FORM_GAMES,
    player_id: int | None = None,
) -> DataFrame:
    """Return game logs for one or all players, with the opponent and rolling averages."""
    return players.game_log(derive_star_schema(spark, data_dir), window, player_id)


def player_home_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's home and away splits by season type."""
    return players.venue_splits(derive_star_schema(spark, data_dir))


def player_log_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player game logs with venue and made-attempted shooting formatted for display."""
    return players.format_game_log(derive_star_schema(spark, data_dir))


def player_per_36(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's per-36-minute stats by season."""
    return players.per_36(derive_star_schema(spark, data_dir))


def season_leaders(
    spark: SparkSession, data_dir: str, num_leaders: int = players.NUM_LEADERS
) -> DataFrame:
    """Return each regular season's leaders in points, rebounds, assists, steals and blocks per game."""
    return players.leaders(derive_star_schema(spark, data_dir), num_leaders)


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history, including trades and returns to former teams."""
    return players.stints(Folder(spark, data_dir))


def starter_bench_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starter and bench totals by team and season."""
    return players.starters_and_bench(Folder(spark, data_dir))


def seasons_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List seasons with their date ranges, newest first."""
    return league.seasons(derive_star_schema(spark, data_dir))


def league_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league-wide monthly scoring, pace, efficiency, three-point share and home advantage."""
    return league.trends(derive_star_schema(spark, data_dir))


def daily_scoreboard(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return each game's teams, score and top scorer, optionally filtered to one day."""
    return league.scoreboard(derive_star_schema(spark, data_dir), day)


def rolling_series_long(
    spark: SparkSession, data_dir: str, window: int = FORM_GAMES
) -> DataFrame:
    """Return the paired rolling series for teams and players in long format, labelled for charts."""
    return league.chart_series(derive_star_schema(spark, data_dir), window)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of active players, teams and games per month, per season and overall."""
    return distributions.activity(derive_star_schema(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles for every range-checked metric."""
    return distributions.metric_quantiles(derive_star_schema(spark, data_dir))


def approx_line_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's approximate percentile within its season, for scoring and shooting efficiency."""
    return distributions.line_percentiles(derive_star_schema(spark, data_dir))


def team_trends_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the team page for all teams, and return each team's headline metrics."""
    star = derive_star_schema(spark, data_dir, reused=[DIM_TEAMS, TEAM_FACTS])
    page = pages.publish_teams(star, Store.scratch(spark, "site"))
    return pages.team_headlines(page)


def player_deep_dive_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the player page for all players, and return each listed player's headline metrics."""
    star = players.with_enriched_facts(derive_star_schema(spark, data_dir))
    page = pages.publish_players(star, Store.scratch(spark, "site"))
    return pages.player_headlines(page)
