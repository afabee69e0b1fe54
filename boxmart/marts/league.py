"""League-wide reports: seasons, monthly trends, the scoreboard and chart series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from boxmart.functions.metrics import means, safe_divide
from boxmart.functions.seasons import yesterday
from boxmart.marts import players, teams
from boxmart.marts.form import FORM_GAMES
from boxmart.operators.joins import lookup_join
from boxmart.schemas import DIM_GAMES, DIM_PLAYERS, PLAYER_FACTS, TEAM_FACTS
from boxmart.warehouse.star import StarSchema

# Rolling mean columns plotted on the same chart, mapped to their labels.
TEAM_SERIES = {"roll_off": "Offensive rating", "roll_def": "Defensive rating"}
PLAYER_SERIES = {"roll_reb": "Rebounds", "roll_ast": "Assists"}


def seasons(star: StarSchema) -> DataFrame:
    """Return each season's game count and date range, numbered newest first.

    The unpartitioned window is safe because four-digit years bound the number of seasons.
    """
    return (
        star.read(DIM_GAMES)
        .filter("season IS NOT NULL")
        .groupBy("season")
        .agg(
            row_number()
            .over(Window.orderBy(desc("season")))
            .cast("bigint")
            .alias("list_no"),
            count("*").alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )


def trends(star: StarSchema) -> DataFrame:
    """Aggregate scoring, pace, efficiency, three-point share and home advantage by month and season type."""
    three_point_attempts = F.sum(when(isnotnull("fga"), col("fg3a")))
    field_goal_attempts = F.sum(when(isnotnull("fg3a"), col("fga")))
    home_won = when(col("is_home"), col("won"))
    return (
        star.read(TEAM_FACTS)
        .groupBy(trunc("game_date", "month").alias("month"), "season_type")
        .agg(
            count_distinct("game_id").alias("games"),
            count_distinct("team_id").alias("teams"),
            *means(
                ppg="pts",
                pace="pace",
                off_rating="off_rating",
                ts_pct="true_shooting_pct",
            ),
            safe_divide(three_point_attempts, field_goal_attempts).alias("three_share"),
            safe_divide(100 * count_if(home_won), count(home_won)).alias(
                "home_win_pct"
            ),
        )
    )


def scoreboard(star: StarSchema, day: date | None = None) -> DataFrame:
    """Return each game's teams, score and top scorer, optionally filtered to one ``day``."""
    date_filter = lit(True) if day is None else col("game_date") == day
    scores = (
        star.home_games()
        .filter(date_filter)
        .selectExpr("game_id", "pts AS home_pts", "opp_pts AS away_pts")
    )
    top_scorer = F.min(
        struct(bitwise_not("pts").alias("most_first"), "player_id", "pts")
    )
    top_scorers = (
        star.player_games(star.read(DIM_GAMES).filter(date_filter))
        .groupBy("game_id")
        .agg(top_scorer.player_id.alias("player_id"), top_scorer.pts.alias("top_pts"))
    )
    games = (
        players.named_games(star).filter(date_filter).join(scores, "game_id", "left")
    )
    return lookup_join(
        games.join(top_scorers, "game_id", "left"), star.read(DIM_PLAYERS), "player_id"
    ).selectExpr(
        "game_id",
        "game_date",
        "season_type",
        "home",
        "away",
        "home_pts",
        "away_pts",
        "player_id AS top_scorer_id",
        "player_name AS top_scorer",
        "top_pts",
    )


def get_scoreboard(star: StarSchema, day: date | None = None) -> DataFrame:
    """Return the scoreboard for ``day``, defaulting to yesterday."""
    return scoreboard(star, day or yesterday())


def chart_series(star: StarSchema, window: int = FORM_GAMES) -> DataFrame:
    """Return the charted team and player rolling means in long format, one labelled value per row."""

    def unpivot_series(
        entity: str, game_log: DataFrame, labels: dict[str, str]
    ) -> DataFrame:
        id_columns = [
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("entity_id"),
            "season_type",
            "game_no",
            "game_date",
        ]
        return game_log.unpivot(
            id_columns,
            [col(name).alias(label) for name, label in labels.items()],
            "series",
            "value",
        )

    team_series = unpivot_series("team", teams.game_log(star, window), TEAM_SERIES)
    stat_lines = star.read(PLAYER_FACTS).select(
        *players.LOG_KEY, *players.GAME_ORDER, *players.FORM_METRICS.values()
    )
    player_form = players.compute_rolling_form(
        stat_lines, star.census(PLAYER_FACTS, "player_id"), window
    )
    return team_series.unionByName(unpivot_series("player", player_form, PLAYER_SERIES))
