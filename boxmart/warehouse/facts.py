"""The player and team facts.

All staging and game dimension columns are passed through. Spark prunes the unused ones, and consumers
that need the season avoid a second join on the facts.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, inline, lit

from boxmart.functions import metrics
from boxmart.functions.columns import record
from boxmart.functions.metrics import DECIMALS, PLAYERS_ON_COURT, REGULATION_MINUTES
from boxmart.operators.joins import lookup_join, hint_shuffle_hash
from boxmart.warehouse import dimensions


def _is_home() -> Column:
    return col("team_id") == col("home_team_id")


@cache
def _player_metrics() -> dict[str, Column]:
    return {
        "min": metrics.decimal_minutes(col("minutes")),
        "true_shooting_pct": metrics.true_shooting(DECIMALS["true_shooting_pct"]),
        "efg_pct": metrics.effective_field_goal(DECIMALS["efg_pct"]),
        "is_home": _is_home(),
    }


def player_games(stat_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Build the player facts for ``games``, with decimal minutes and shooting efficiency.

    Stat lines with null minutes remain in staging only, because they would bias every average towards zero.
    """
    played_df = stat_lines.filter("minutes IS NOT NULL")
    return lookup_join(
        played_df, hint_shuffle_hash(games), "game_id", "inner"
    ).withColumns(_player_metrics())


@cache
def _collect_game_sides() -> Column:
    opponent_struct = record(
        opponent_id=col("team_id"), opp_pts=col("pts"), opp_estimate=col("estimate")
    )
    return collect_list(opponent_struct).over(Window.partitionBy("game_id"))


@cache
def _team_metrics() -> dict[str, Column]:
    # Both estimates are in hundredths of a possession, so their mean is the sum divided by 200.
    scaled_possessions = col("estimate") + col("opp_estimate")
    scale = lit(200).cast("bigint")
    scored = 100 * scale * col("pts")
    allowed = 100 * scale * col("opp_pts")
    fractions = {
        "possessions": (scaled_possessions, scale),
        "pace": (
            REGULATION_MINUTES * PLAYERS_ON_COURT * scaled_possessions,
            scale * col("min"),
        ),
        "off_rating": (scored, scaled_possessions),
        "def_rating": (allowed, scaled_possessions),
        "net_rating": (scored - allowed, scaled_possessions),
    }
    return {
        "turnovers": col("tov"),
        "won": col("wl") == "W",
        "is_home": _is_home(),
        "true_shooting_pct": metrics.true_shooting(DECIMALS["true_shooting_pct"]),
        **{
            name: metrics.safe_divide(*fraction, DECIMALS[name])
            for name, fraction in fractions.items()
        },
    }


def team_games(sides: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Pair each team row with its opponent and compute possessions, pace and points per 100 possessions.

    ``games`` is derived from ``sides`` by default. Both teams have about the same number of possessions,
    so the mean of their two estimates is used, and pace is scaled to regulation time. A game staged with a
    third team row produces one row per opponent, which the quality checks report.

    Rows are partitioned by game, and each game has only two or three rows regardless of table size. A team that
    plays a large share of all games therefore causes no data skew.
    """
    with_estimates = sides.withColumn("estimate", metrics.possession_hundredths())
    if games is None:
        with_games = dimensions.join_sides_to_games(with_estimates)
    else:
        with_games = with_estimates.drop("game_date").join(
            hint_shuffle_hash(games), "game_id"
        )
    with_opponents = with_games.withColumn("opponents", _collect_game_sides()).select(
        "*", inline("opponents")
    )
    return with_opponents.filter("team_id <> opponent_id").withColumns(_team_metrics())
