"""Player averages, game logs, leaders and team histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    when,
)

from boxmart.functions import metrics
from boxmart.functions.columns import record
from boxmart.functions.games import venue
from boxmart.functions.metrics import means, total
from boxmart.functions.text import is_not_blank
from boxmart.marts.form import FORM_GAMES, with_rolling_form
from boxmart.marts.teams import get_abbreviations, filter_regular_season
from boxmart.operators.joins import lookup_join, semi_join
from boxmart.operators.logs import RollingAggregate, OrderedLogs
from boxmart.operators.ranks import top_n_per_key
from boxmart.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    PLAYER_FACTS,
    SHOT_COUNTS,
    STG_GAMES,
    STG_PLAYER_BOX,
)
from boxmart.sources.folder import TableSource
from boxmart.sources.scratch import materialise
from boxmart.warehouse.dimensions import appearances
from boxmart.warehouse.star import (
    DerivedStarSchema,
    StarSchema,
    with_materialised_tables,
)

MIN_GAMES = 20
NUM_LEADERS = 10
LOG_KEY = ("player_id", "season_type")
GAME_ORDER = ("game_date", "game_id")
PRODUCTION_STATS = ("pts", "reb", "ast", "stl", "blk")
# Maps each rolling average in the player game log to its source fact column.
FORM_METRICS = {
    "roll_pts": "pts",
    "roll_min": "min",
    "roll_reb": "reb",
    "roll_ast": "ast",
    "roll_ts": "true_shooting_pct",
}

_GAME_COLUMNS = (*LOG_KEY, "game_id", "game_date", "opponent")


def named_games(star: StarSchema) -> DataFrame:
    """Return the game dimension with the ``home`` and ``away`` team abbreviations."""
    games = star.read(DIM_GAMES)
    for side in ("home", "away"):
        games = lookup_join(
            games, get_abbreviations(star, f"{side}_team_id", side), f"{side}_team_id"
        )
    return games


def with_enriched_facts(star: StarSchema) -> StarSchema:
    """Return the star schema with its player facts enriched with ``opponent`` and materialised for reuse."""
    facts = _enrich_facts(star).select(*PLAYER_FACTS.columns, "opponent")
    return with_materialised_tables(
        facts.sparkSession, star, {PLAYER_FACTS.name: facts}
    )


def _enrich_facts(star: StarSchema) -> DataFrame:
    """Return the player facts, adding ``opponent`` if it is missing.

    Team abbreviations are joined to the games first to avoid a second join on the much larger fact table.
    """
    facts = star.read(PLAYER_FACTS)
    return (
        facts
        if "opponent" in facts.columns
        else _with_opponent(star, materialise(named_games(star), "named-games"))
    )


def _with_opponent(star: StarSchema, games: DataFrame) -> DataFrame:
    return star.player_games(games).withColumn(
        "opponent", expr("if(is_home, away, home)")
    )


def _games() -> Column:
    return count("*").alias("games")


def _sums(*columns: str) -> list[Column]:
    return [total(column).alias(column) for column in columns]


def listing(star: StarSchema, least_games: int = MIN_GAMES) -> DataFrame:
    """List players with enough games to show a trend, with a label that disambiguates duplicate names."""
    scoring = (
        star.read(PLAYER_FACTS).groupBy("player_id").agg(_games(), *means(ppg="pts"))
    )
    eligible_players = star.read(DIM_PLAYERS).join(
        scoring.filter(col("games") >= least_games), "player_id"
    )
    team = coalesce("team", lit("\N{EM DASH}"))
    label = concat_ws(" \N{MIDDLE DOT} ", "player_name", team, "position")
    return lookup_join(
        eligible_players, get_abbreviations(star, "team_id", "team"), "team_id"
    ).select(
        "player_id",
        "player_name",
        "position",
        "team",
        "games",
        "ppg",
        label.alias("label"),
    )


def leading_scorer(players: DataFrame) -> DataFrame:
    """Return the player with the highest scoring average in a ``listing`` result."""
    top_scorer = players.orderBy(desc("ppg"), "player_name", "player_id").limit(1)
    return top_scorer.select("player_id", "player_name", "label", "games", "ppg")


def summary(star: StarSchema) -> DataFrame:
    """Aggregate per-game averages and shooting totals by player and season type."""
    return (
        star.read(PLAYER_FACTS)
        .groupBy(*LOG_KEY)
        .agg(
            _games(),
            *means(
                mpg="min",
                ppg="pts",
                rpg="reb",
                apg="ast",
                spg="stl",
                bpg="blk",
                topg="turnovers",
            ),
            *means(ts_pct="true_shooting_pct", efg_pct="efg_pct"),
            *_sums("fgm", "fga", "fg3m", "fg3a"),
        )
    )


def venue_splits(star: StarSchema) -> DataFrame:
    """Aggregate home and away per-game averages by player and season type."""
    splits = star.read(PLAYER_FACTS).groupBy(*LOG_KEY, venue())
    return splits.agg(
        _games(), *means(ppg="pts", rpg="reb", apg="ast", ts_pct="true_shooting_pct")
    )


def compute_rolling_form(
    facts: DataFrame,
    census: DataFrame,
    window: int = FORM_GAMES,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the game number and rolling averages to ``facts``, per player and season type."""
    logs = OrderedLogs.of(facts, LOG_KEY, GAME_ORDER, census).in_buckets(bucket)
    return with_rolling_form(logs, window, FORM_METRICS).rows.select(
        *facts.columns, "game_no", *FORM_METRICS
    )


def game_log(
    star: StarSchema,
    window: int = FORM_GAMES,
    player_id: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Build player game logs by season type, with the opponent and rolling production and shooting averages.

    Pass ``player_id`` to filter to one player. See ``OrderedLogs.in_buckets`` for ``bucket``.
    """
    stat_columns = [
        "min",
        *PRODUCTION_STATS,
        *SHOT_COUNTS,
        "turnovers",
        "plus_minus",
        "true_shooting_pct",
        "efg_pct",
    ]
    census = star.census(PLAYER_FACTS, "player_id")
    if player_id is None:
        facts = _enrich_facts(star)
    else:
        player_filter = col("player_id") == player_id
        facts = _with_opponent(star, named_games(star)).filter(player_filter)
        census = census.filter(player_filter)
    return compute_rolling_form(
        facts.select(*_GAME_COLUMNS, "is_home", *stat_columns), census, window, bucket
    )


def display_columns() -> list[Column]:
    """Return the venue and made-attempted shooting columns of a player fact, formatted for display."""
    return [
        venue(),
        concat_ws("-", "fgm", "fga").alias("fg"),
        concat_ws("-", "fg3m", "fg3a").alias("threes"),
    ]


def format_game_log(star: StarSchema) -> DataFrame:
    """Format player game logs for display."""
    venue_column, *shooting_columns = display_columns()
    return _enrich_facts(star).select(
        *_GAME_COLUMNS,
        venue_column,
        "min",
        "pts",
        "reb",
        "ast",
        *shooting_columns,
        "true_shooting_pct",
        "plus_minus",
    )


def per_36(star: StarSchema) -> DataFrame:
    """Compute each player's per-36-minute stats by season, with shooting efficiency based on season totals."""
    return (
        star.player_games()
        .filter("min > 0 AND season IS NOT NULL")
        .groupBy("player_id", "season", "season_type")
        .agg(
            _games(),
            total("min").alias("minutes"),
            *metrics.per_36(*PRODUCTION_STATS, "turnovers"),
            *_sums("pts", *SHOT_COUNTS),
        )
        .withColumns(
            {
                "ts_pct": metrics.true_shooting(),
                "efg_pct": metrics.effective_field_goal(),
            }
        )
        .drop("pts", *SHOT_COUNTS)
    )


def leaders(star: StarSchema, places: int = NUM_LEADERS) -> DataFrame:
    """Return the top players by per-game average for each regular season and stat category.

    To qualify, a player needs at least half as many games as the player with the most that season.
    """
    by_player_season = filter_regular_season(star.player_games()).groupBy(
        "season", "player_id"
    )
    season_totals = materialise(
        by_player_season.agg(_games(), *_sums(*PRODUCTION_STATS)), "player-seasons"
    )
    max_games = season_totals.groupBy("season").agg(F.max("games").alias("most_games"))
    categories = array(
        *(record(category=lit(stat), amount=col(stat)) for stat in PRODUCTION_STATS)
    )
    candidates = (
        lookup_join(season_totals, max_games, "season", "inner")
        .filter("2 * games >= most_games")
        .select("season", "player_id", "games", inline(categories))
        .withColumn("per_game", expr("amount / games"))
    )
    order = [desc("per_game"), asc("player_id")]
    top_players = materialise(
        top_n_per_key(candidates, ["season", "category"], order, places), "leaders"
    )
    names = semi_join(star.read(DIM_PLAYERS), top_players.select("player_id"))
    return top_players.join(names, "player_id", "left").select(
        "season", "category", "place", "player_id", "player_name", "games", "per_game"
    )


def stints(staging: TableSource) -> DataFrame:
    """Group the games each player dressed for into stints of consecutive games with the same team."""
    box_scores = staging.read(STG_PLAYER_BOX).select(
        "game_id", "player_id", "team_id", "minutes"
    )
    player_appearances = appearances(box_scores, staging.read(STG_GAMES))
    career_logs = (
        OrderedLogs.of(
            player_appearances,
            ["player_id"],
            GAME_ORDER,
            census=box_scores.select("player_id"),
        )
        .rolling(former_team_id=RollingAggregate(F.max("team_id"), rows=1, skip=1))
        .running_sums(stint_no=expr("int(team_id IS DISTINCT FROM former_team_id)"))
        .mark_last("is_latest")
    )
    return career_logs.rows.groupBy("player_id", "stint_no", "team_id").agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        count("*").alias("appearances"),
        count("minutes").alias("played"),
        bool_or("is_latest").alias("is_current"),
    )


def starters_and_bench(staging: TableSource) -> DataFrame:
    """Aggregate starter and bench totals by team and season. Starter status is only available in staging."""
    team_season_key = ["team_id", "season", "season_type"]
    unit = when(is_not_blank("position"), "starters").otherwise("bench")
    return (
        DerivedStarSchema(staging)
        .player_games()
        .filter("season IS NOT NULL")
        .groupBy(*team_season_key, unit.alias("unit"))
        .agg(
            count("*").alias("lines"),
            count_distinct("player_id").alias("players"),
            total("min").alias("minutes"),
            *_sums("pts", "reb", "ast"),
        )
        .withColumn(
            "pts_share",
            metrics.safe_divide(
                col("pts"), F.sum("pts").over(Window.partitionBy(*team_season_key))
            ),
        )
    )
