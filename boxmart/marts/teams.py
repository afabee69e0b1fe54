"""Team records, ratings, game logs and standings."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from boxmart.functions.columns import alias_columns
from boxmart.functions.games import venue
from boxmart.functions.metrics import from_fixed_point, means, to_fixed_point
from boxmart.marts.form import FORM_GAMES, with_rolling_form
from boxmart.operators.joins import lookup_join
from boxmart.operators.logs import OrderedLogs
from boxmart.operators.ranks import latest_per_key, with_rank
from boxmart.schemas import DIM_GAMES, DIM_TEAMS, TEAM_FACTS
from boxmart.sources.scratch import materialise
from boxmart.warehouse.star import StarSchema

LOG_KEY = ("team_id", "season_type")
GAME_ORDER = ("game_date", "game_id", "opponent_id")
RATINGS = ("off_rating", "def_rating", "net_rating")
# Maps each rolling average in the team game log to its source fact column.
FORM_METRICS = {
    "roll_net": "net_rating",
    "roll_off": "off_rating",
    "roll_def": "def_rating",
    "roll_pace": "pace",
}

_GAME_COLUMNS = (*LOG_KEY, "game_id", "opponent_id", "game_date", "opponent")


@cache
def _record_aggregates(*names: str) -> list[Column]:
    """Return the named win-loss aggregates. Unfinished games count as games, but not as wins or losses."""
    games, wins = count("*"), count_if("won")
    aggregates = {
        "games": games,
        "wins": wins,
        "losses": count_if(~col("won")),
        "win_pct": 100 * wins / games,
    }
    return [aggregates[name].alias(name) for name in names]


def get_abbreviations(star: StarSchema, team_id: str, name: str) -> DataFrame:
    """Return each team's id and latest abbreviation, aliased to the given column names."""
    return star.read(DIM_TEAMS).select("team_id", "abbreviation").toDF(team_id, name)


def _enrich_facts(star: StarSchema) -> DataFrame:
    return lookup_join(
        star.read(TEAM_FACTS),
        get_abbreviations(star, "opponent_id", "opponent"),
        "opponent_id",
    )


def filter_regular_season(facts: DataFrame) -> DataFrame:
    """Filter to regular-season facts with a non-null season."""
    return facts.filter("season_type = 'regular' AND season IS NOT NULL")


def listing(star: StarSchema) -> DataFrame:
    """List all teams, numbered in name order."""
    teams = star.read(DIM_TEAMS).select(
        "team_id", "abbreviation", "full_name", "conference", "division"
    )
    ordered = OrderedLogs.of(teams, key=[], order=["full_name", "team_id"])
    return ordered.running_sums(list_no=lit(1)).rows


def summary(star: StarSchema) -> DataFrame:
    """Aggregate win-loss record, scoring, ratings and pace by team and season type."""
    return (
        star.read(TEAM_FACTS)
        .groupBy(*LOG_KEY)
        .agg(
            *_record_aggregates("games", "wins", "losses", "win_pct"),
            *means(ppg="pts", opp_ppg="opp_pts"),
            *means(*RATINGS, "pace", ts_pct="true_shooting_pct"),
        )
    )


def venue_splits(star: StarSchema) -> DataFrame:
    """Aggregate home and away records, scoring and ratings by team and season type."""
    splits = star.read(TEAM_FACTS).groupBy(*LOG_KEY, venue())
    return splits.agg(
        *_record_aggregates("games", "wins", "win_pct"),
        *means(ppg="pts"),
        *means(*RATINGS),
    )


def game_log(
    star: StarSchema,
    window: int = FORM_GAMES,
    team_id: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Build team game logs by season type, with rolling ratings and pace and a running win percentage.

    Pass ``team_id`` to filter to one team. See ``OrderedLogs.in_buckets`` for ``bucket``.
    """
    team_filter = lit(True) if team_id is None else col("team_id") == team_id
    output_columns = [
        *_GAME_COLUMNS,
        "is_home",
        "won",
        "pts",
        "opp_pts",
        *RATINGS,
        "pace",
        "true_shooting_pct",
    ]
    census = star.census(TEAM_FACTS, "team_id").filter(team_filter)
    logs = OrderedLogs.of(
        _enrich_facts(star).filter(team_filter).select(*output_columns),
        LOG_KEY,
        GAME_ORDER,
        census,
    ).in_buckets(bucket)
    return with_rolling_form(
        logs, window, FORM_METRICS, wins=col("won").cast("int")
    ).rows.select(
        *output_columns,
        "game_no",
        *FORM_METRICS,
        expr("100 * wins / game_no").alias("win_pct"),
    )


def display_columns() -> list[Column]:
    """Return the venue, result and score columns of a team fact, formatted for display."""
    result = when(col("won"), "W").when(~col("won"), "L")
    score = concat(
        col("pts").cast("string"), lit("\N{EN DASH}"), col("opp_pts").cast("string")
    )
    return [venue(), *alias_columns(result=result, score=score)]


def log_display(star: StarSchema) -> DataFrame:
    """Format team game logs for display."""
    return _enrich_facts(star).select(
        *_GAME_COLUMNS, *display_columns(), *RATINGS, "pace"
    )


def season_to_date(star: StarSchema, window: int = FORM_GAMES) -> DataFrame:
    """Compute each team's record, streak and rolling form after every finished game, resetting each season."""
    team_season_key = ["team_id", "season", "season_type"]
    finished_games = star.team_games().filter("won IS NOT NULL AND season IS NOT NULL")
    results = finished_games.select(*team_season_key, *GAME_ORDER, "won", "net_rating")
    season_logs = OrderedLogs.of(
        results, team_season_key, GAME_ORDER, star.census(TEAM_FACTS, "team_id")
    )
    won, game_no = col("won"), col("game_no")
    running_stats = with_rolling_form(
        season_logs,
        window,
        {"roll_net": "net_rating"},
        wins=won.cast("int"),
        net_units=to_fixed_point("net_rating"),
        rated=isnotnull("net_rating").cast("int"),
    ).running_maxima(
        last_win=when(won, game_no).otherwise(0),
        last_loss=when(won, 0).otherwise(game_no),
    )
    return running_stats.rows.select(
        *team_season_key,
        "game_id",
        "opponent_id",
        "game_date",
        "game_no",
        "wins",
        expr("game_no - wins").alias("losses"),
        expr("100 * wins / game_no").alias("win_pct"),
        expr("last_win - last_loss").alias("streak"),
        from_fixed_point(try_divide("net_units", "rated"), "net_rating").alias(
            "net_to_date"
        ),
        "roll_net",
    )


def head_to_head(star: StarSchema) -> DataFrame:
    """Aggregate the record, scoring, net rating and latest game of every matchup, from each team's perspective."""
    last_game = F.max(struct("game_date", "game_id", "won"))
    return (
        star.read(TEAM_FACTS)
        .groupBy("team_id", "opponent_id", "season_type")
        .agg(
            *_record_aggregates("games", "wins", "losses"),
            *means(ppg="pts", opp_ppg="opp_pts", net_rating="net_rating"),
            *alias_columns(
                last_game_id=last_game.game_id,
                last_date=last_game.game_date,
                last_won=last_game.won,
            ),
        )
    )


def against_playoff_teams(star: StarSchema) -> DataFrame:
    """Split each team's regular-season results by whether the opponent reached that season's playoffs."""
    playoff_teams = (
        star.read(DIM_GAMES)
        .filter("season_type = 'playoffs'")
        .select(
            "season",
            explode(array("home_team_id", "away_team_id")).alias("opponent_id"),
        )
        .groupBy("season", "opponent_id")
        .agg(count("*").alias("playoff_games"))
    )
    return (
        lookup_join(
            filter_regular_season(star.team_games()),
            playoff_teams,
            ["season", "opponent_id"],
        )
        .groupBy(
            "season", "team_id", isnotnull("playoff_games").alias("vs_playoff_team")
        )
        .agg(*_record_aggregates("games", "wins"), *means(*RATINGS))
    )


def standings(star: StarSchema, staged_teams: DataFrame) -> DataFrame:
    """Compute regular-season standings with conference and division ranks.

    Each team's conference and division come from its latest ``staged_teams`` row as of that season.
    """
    key = ["season", "team_id"]
    finished_games = filter_regular_season(star.team_games()).filter("won IS NOT NULL")
    records = finished_games.groupBy(*key).agg(
        *_record_aggregates("wins", "losses", "win_pct")
    )
    alignments = staged_teams.selectExpr(
        "team_id AS aligned_id", "season AS since", "conference", "division"
    )
    candidates = records.join(
        alignments, expr("team_id = aligned_id AND since <= season"), "left"
    )
    team_seasons = materialise(
        latest_per_key(candidates, key, order=["since"]), "standings"
    )
    # win_pct is a single division of two integers, so equal ratios tie exactly in floating point.
    conference_ranked = with_rank(
        team_seasons, "conference_rank", ["season", "conference"], "win_pct"
    )
    return with_rank(
        conference_ranked,
        "division_rank",
        ["season", "conference", "division"],
        "win_pct",
    ).select(
        *key,
        "conference",
        "division",
        "wins",
        "losses",
        "win_pct",
        "conference_rank",
        "division_rank",
    )
