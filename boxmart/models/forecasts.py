"""Forecasts of game winners and player points.

Models are trained on games before a cutoff date and applied to games on or after it. Each game's features are
computed from earlier games only.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
)

from boxmart.functions.columns import alias_columns
from boxmart.functions.seasons import season_of
from boxmart.marts.form import FORM_GAMES
from boxmart.marts.players import GAME_ORDER
from boxmart.models.linear import fit_lda, fit_linear_regression
from boxmart.models.ratings import PRIOR_GAMES
from boxmart.operators.joins import lookup_join
from boxmart.operators.logs import RollingAggregate, OrderedLogs
from boxmart.quality.checks import RANGES
from boxmart.schemas import PLAYER_FACTS, TEAM_FACTS
from boxmart.sources.scratch import materialise
from boxmart.warehouse.star import StarSchema

Bounds = tuple[float, float]

# Values outside these bounds reflect garbage time or recording errors more than ability.
MARGIN_BOUNDS = (-30, 30)
COUNT_BOUNDS = (0, 100)


def _clip(value: Column | str, bounds: Bounds) -> Column:
    """Clip the value to the bounds, mapping null to the lower bound."""
    return least(greatest(value, lit(bounds[0])), lit(bounds[1]))


def _compute_pregame_form(star: StarSchema, margin_bounds: Bounds) -> DataFrame:
    """Compute each team's all-time and season-to-date mean margin before each game date, shrunk towards zero.

    Games are pre-aggregated by date, so the windows hold one row per day however many games a team plays.
    """
    daily_totals = (
        star.read(TEAM_FACTS)
        .withColumn("margin", expr("bigint(pts) - opp_pts"))
        .groupBy("team_id", "game_date")
        .agg(
            count("margin").alias("games"),
            F.sum(_clip(coalesce("margin", lit(0)), margin_bounds)).alias("margin"),
        )
    )

    def compute_smoothed_margin(*partition_by: Column | str) -> Column:
        prior_days = (
            Window.partitionBy(*partition_by)
            .orderBy("game_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(
            F.sum("margin").over(prior_days)
            / (F.sum("games").over(prior_days) + PRIOR_GAMES),
            lit(0),
        )

    form_columns = alias_columns(
        history=compute_smoothed_margin("team_id"),
        season=compute_smoothed_margin("team_id", season_of("game_date")),
    )
    return daily_totals.select("team_id", "game_date", *form_columns)


def predict_home_wins(
    star: StarSchema, cutoff: date, margin_bounds: Bounds = MARGIN_BOUNDS
) -> DataFrame:
    """Predict the home win probability for each game on or after the cutoff, using both teams' form.

    Each game's margin is clipped to ``margin_bounds`` when computing form.
    """
    form = _compute_pregame_form(star, margin_bounds)
    games = star.home_games().selectExpr(
        "game_id", "game_date", "home_team_id", "away_team_id", "won AS home_won"
    )
    games_with_form = games
    for side in ("home", "away"):
        join_key = [f"{side}_team_id", "game_date"]
        games_with_form = lookup_join(
            games_with_form,
            form.toDF(*join_key, f"{side}_history", f"{side}_season"),
            join_key,
        )
    form_diffs = {
        "history_edge": expr("home_history - away_history"),
        "season_edge": expr("home_season - away_season"),
    }
    features = materialise(
        games_with_form.select(*games.columns, *alias_columns(**form_diffs)),
        "game-features",
    )

    is_training = col("game_date") < cutoff
    scores = fit_lda(
        features.filter(is_training & isnotnull("home_won")),
        list(form_diffs),
        "home_won",
    )
    # Fall back to even odds unless the training data contains both classes.
    log_odds = scores[True] - scores[False] if len(scores) == 2 else lit(0)
    return features.filter(~is_training).select(
        *games.columns, (1 / (1 + exp(-log_odds))).alias("home_win_prob")
    )


def predict_player_points(
    star: StarSchema,
    cutoff: date,
    window: int = FORM_GAMES,
    count_bounds: Bounds = COUNT_BOUNDS,
) -> DataFrame:
    """Predict points for each stat line on or after the cutoff that has at least ``window`` prior games.

    The average points over those games is returned as a baseline. The model fits a correction to that average from
    career scoring, recent shots and minutes, and venue. Points and shots are clipped to ``count_bounds`` in the
    features. The prediction itself is only floored at zero.
    """
    stat_lines = star.read(PLAYER_FACTS).select(
        "game_id", "player_id", "game_date", "is_home", "pts", "fga", "min"
    )
    points = _clip("pts", count_bounds)
    rolling_inputs = {
        "baseline_pts": col("pts"),
        "recent_pts": points,
        "recent_fga": _clip("fga", count_bounds),
        "recent_min": _clip("min", RANGES["min"]),
    }
    career_logs = (
        OrderedLogs.of(
            stat_lines,
            ["player_id"],
            GAME_ORDER,
            star.census(PLAYER_FACTS, "player_id"),
        )
        .rolling(
            **{
                name: RollingAggregate(avg(value), window, skip=1)
                for name, value in rolling_inputs.items()
            }
        )
        .running_sums(game_no=lit(1), scored=points)
    )
    output_columns = ["game_id", "player_id", "game_date", "pts"]
    derived_columns = alias_columns(
        career_pts=(col("scored") - points) / (col("game_no") - 1),
        at_home=col("is_home").cast("int"),
        surprise=points - col("recent_pts"),
    )
    eligible_lines = career_logs.rows.filter(col("game_no") > window)
    features = materialise(
        eligible_lines.select(*output_columns, *rolling_inputs, *derived_columns),
        "line-features",
    )

    is_training = col("game_date") < cutoff
    feature_columns = [
        "recent_pts",
        "recent_fga",
        "recent_min",
        "career_pts",
        "at_home",
    ]
    forecast = col("recent_pts") + fit_linear_regression(
        features.filter(is_training), feature_columns, "surprise"
    )
    predicted = greatest(forecast, lit(0)).alias("predicted_pts")
    return features.filter(~is_training).select(
        *output_columns, "baseline_pts", predicted
    )
