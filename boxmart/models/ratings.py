"""Opponent-adjusted season ratings for teams and players, and the free-throw weight for possession estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    exp,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    pmod,
    spark_partition_id,
    sqrt,
    substring_index,
    when,
)

from boxmart.functions.columns import alias_columns
from boxmart.functions.metrics import (
    FREE_THROW_WEIGHT,
    PLAYERS_ON_COURT,
    to_fixed_point,
    total,
)
from boxmart.marts.teams import filter_regular_season
from boxmart.models.fixed_point import solve_fixed_point
from boxmart.operators.groups import (
    get_group_row_limit,
    has_hot_key,
    with_group_aggregates,
)
from boxmart.operators.joins import lookup_join
from boxmart.schemas import PLAYER_FACTS
from boxmart.sources.scratch import cached, materialise
from boxmart.warehouse.star import StarSchema

# Regularise small samples with a prior of this many tied games against an average opponent.
PRIOR_GAMES = 10

# Strengths above about 1e5 or below 1e-5 are constrained by the team's games rather than by the prior's curvature.
_MIN_CURVATURE = 1e-4
_SEASON_GROUPS = 8
# Each block of player-game rows is sorted by one task and sized to hold this many of the largest non-hot games.
_GROUPS_PER_BLOCK = 4

_TEAM_KEY = ["season", "team_id"]
_PLAYER_KEY = ["season", "player_id"]


def _aggregate_matchups(facts: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by season, team and opponent, so that each iteration scans matchups rather than games."""
    matchups = facts.groupBy(*_TEAM_KEY, "opponent_id").agg(
        *alias_columns(games=count("*"), **aggregates)
    )
    return materialise(matchups, "meetings")


def _aggregate_team_records(matchups: DataFrame, result: str) -> DataFrame:
    counts = alias_columns(games=F.sum("games"), weight=F.sum("games") + PRIOR_GAMES)
    return matchups.groupBy(*_TEAM_KEY).agg(*counts, F.sum(result).alias(result))


def _with_opponent_value(matchups: DataFrame, values: DataFrame) -> DataFrame:
    return lookup_join(
        matchups,
        values.toDF("season", "opponent_id", "opponent_value"),
        ["season", "opponent_id"],
    )


def adjusted_net_ratings(star: StarSchema, tolerance: float = 0.009) -> DataFrame:
    """Compute each team's regular-season net rating, adjusted for strength of schedule.

    A rating is the mean of net rating plus opponent rating over the team's games and the prior games. The
    error of each rating is bounded by the largest absolute residual divided by ``PRIOR_GAMES``.
    """
    facts = filter_regular_season(star.team_games()).filter("net_rating IS NOT NULL")
    opponent_rating_sum = expr("sum(games * opponent_value) AS faced")
    residual = expr("margin + faced - weight * value")
    matchups = _aggregate_matchups(facts, margin=total("net_rating"))
    solution = solve_fixed_point(
        _aggregate_team_records(matchups, "margin"),
        _TEAM_KEY,
        gather=lambda values: _with_opponent_value(matchups, values)
        .groupBy(*_TEAM_KEY)
        .agg(opponent_rating_sum),
        step=residual / col("weight"),
        error_bound=F.max(F.abs(residual)) / PRIOR_GAMES,
        tolerance=tolerance,
    )
    return solution.selectExpr(
        *_TEAM_KEY,
        "games",
        "margin / games AS net_rating",
        "value AS adjusted_rating",
        "faced / games AS schedule_strength",
    )


def win_strengths(star: StarSchema, tolerance: float = 0.008) -> DataFrame:
    """Fit each team's regular-season Bradley-Terry strength, where s beats t with probability s / (s + t).

    Log strengths are updated until a team's wins and losses balance, each weighted by the probability of the
    opposite outcome (Newman, "Efficient computation of rankings from pairwise comparisons", 2023). The
    tolerance is relative.
    """
    facts = filter_regular_season(star.team_games()).filter("pts <> opp_pts")
    log_odds = expr("value - opponent_value")
    aggregates = alias_columns(
        upsets=F.sum(col("wins") * _sigmoid(-log_odds)),
        slips=F.sum(expr("games - wins") * _sigmoid(log_odds)),
        surprisal=F.sum(col("wins") * _negative_log_sigmoid(log_odds)),
    )
    p_win = _sigmoid(col("value"))
    p_loss = _sigmoid(-col("value"))
    win_term = col("upsets") + PRIOR_GAMES / 2 * p_loss
    loss_term = col("slips") + PRIOR_GAMES / 2 * p_win
    matchups = _aggregate_matchups(facts, wins=expr("count_if(pts > opp_pts)"))

    def aggregate_outcomes(values: DataFrame) -> DataFrame:
        return (
            lookup_join(_with_opponent_value(matchups, values), values, _TEAM_KEY)
            .groupBy(*_TEAM_KEY)
            .agg(*aggregates)
        )

    solution = solve_fixed_point(
        _aggregate_team_records(matchups, "wins"),
        _TEAM_KEY,
        aggregate_outcomes,
        step=ln(win_term) - ln(loss_term),
        error_bound=F.max(
            F.abs(win_term - loss_term)
            / greatest(PRIOR_GAMES * p_win * p_loss, lit(_MIN_CURVATURE))
        ),
        tolerance=tolerance,
        loss=F.sum(
            col("surprisal")
            + PRIOR_GAMES
            / 2
            * (
                _negative_log_sigmoid(col("value"))
                + _negative_log_sigmoid(-col("value"))
            )
        ),
    )
    return solution.select(*_TEAM_KEY, "games", "wins", exp("value").alias("strength"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _negative_log_sigmoid(log_odds: Column) -> Column:
    """Compute ``-log(sigmoid(log_odds))`` in a numerically stable way."""
    return greatest(-log_odds, lit(0)) + log1p(exp(-F.abs(log_odds)))


def _build_lineups(star: StarSchema, hot: bool, blocks: int) -> DataFrame:
    """Return player-game rows with a signed ``share`` of minutes, for games with a net rating and both lineups.

    Rows are range-partitioned into blocks of adjacent games, which tend to have the same players. ``slot`` is
    a player's index within a block.
    """
    games = filter_regular_season(star.home_games()).filter("net_rating IS NOT NULL")
    player_games = star.player_games(
        games.select("game_id", "season", "home_team_id", "away_team_id", "net_rating")
    )
    appearances = player_games.filter(
        "min > 0 AND team_id IN (home_team_id, away_team_id)"
    )
    minutes = to_fixed_point("min")
    is_home = col("is_home")
    partitioned = appearances.repartitionByRange(
        blocks, "game_id", *(["player_id"] if hot else [])
    )
    with_totals = with_group_aggregates(
        partitioned.withColumn("block", spark_partition_id()),
        ["game_id"],
        hot,
        home_minutes=F.sum(when(is_home, minutes)),
        away_minutes=F.sum(when(~is_home, minutes)),
        first_player_id=F.min("player_id"),
    )
    share = (
        PLAYERS_ON_COURT * minutes / expr("if(is_home, home_minutes, -away_minutes)")
    )
    derived_cols = alias_columns(
        share=share, opens_game=expr("player_id = first_player_id")
    )
    complete = with_totals.filter(
        "home_minutes IS NOT NULL AND away_minutes IS NOT NULL"
    )
    # Materialise first, so that block assignments are stable if a partition is recomputed.
    lineups = materialise(
        complete.select(
            "block", *_PLAYER_KEY, "game_id", "net_rating", "min", *derived_cols
        ),
        "lineups",
    )
    slot = dense_rank().over(Window.partitionBy("block").orderBy(*_PLAYER_KEY)) - 1
    return (
        lineups.repartitionById(blocks, "block")
        .withColumn("slot", slot)
        .sortWithinPartitions("block", "game_id")
    )


def _player_records(lineups: DataFrame) -> DataFrame:
    """Aggregate each player's games, minutes and share-weighted net rating less home advantage (``observed``)."""
    aggregates = alias_columns(
        games=count("*"),
        minutes=total("min"),
        shares=F.sum("share"),
        observed=expr("sum(share * net_rating)"),
        # Approximates the maximum curvature for a player with one season of games, and grows with more games.
        weight=10 * PRIOR_GAMES + expr("sum(share * share)"),
    )
    home_advantage = (
        lineups.filter("opens_game")
        .groupBy("season")
        .agg(avg("net_rating").alias("edge"))
    )
    records = lookup_join(
        lineups.groupBy(*_PLAYER_KEY).agg(*aggregates), home_advantage, "season"
    )
    centred = records.withColumn("observed", expr("observed - edge * shares")).drop(
        "edge", "shares"
    )
    return materialise(centred, "player-records")


def adjusted_plus_minus(star: StarSchema, tolerance: float = 0.045) -> DataFrame:
    """Estimate each player's regular-season effect on net rating, adjusted for teammates and opponents.

    Fits a ridge regression of each game's net rating, less the season's home advantage, on the players' shares
    of minutes. The error of each effect is bounded by the norm of its season's gradient divided by the penalty.
    To avoid shuffling the cached lineups, each iteration sends every block an array of its players' coefficients.
    Per-game sums use a join instead of a window only when a game is too large for one task.
    """
    game_ids = star.census(PLAYER_FACTS, "game_id")
    spark = game_ids.sparkSession
    hot = has_hot_key(game_ids)
    # Every iteration reuses the cached partitioning, which Spark does not adapt to the size of the data.
    num_blocks = max(
        game_ids.count() // (_GROUPS_PER_BLOCK * get_group_row_limit(spark)) + 1,
        spark.sparkContext.defaultParallelism,
    )
    prediction = expr("sum(share * value)")
    gradient = expr("observed - explained") - PRIOR_GAMES * col("value")
    season_group = pmod(
        substring_index("season", "-", 1).try_cast("int"), lit(_SEASON_GROUPS)
    )
    squared_norms = [
        F.sum(when(coalesce(season_group, lit(0)) == i, gradient**2))
        for i in range(_SEASON_GROUPS)
    ]
    with cached(_build_lineups(star, hot, num_blocks)) as lineups:
        slots = materialise(
            lineups.select("block", "slot", *_PLAYER_KEY).distinct(), "slots"
        )

        def aggregate_predictions(values: DataFrame) -> DataFrame:
            by_block = (
                lookup_join(slots, values, _PLAYER_KEY)
                .repartitionById(num_blocks, "block")
                .groupBy("block")
            )
            arrays = by_block.agg(
                expr("sort_array(collect_list(struct(slot, value))).value AS values")
            )
            with_values = lineups.join(arrays.hint("shuffle_hash"), "block").withColumn(
                "value", expr("values[slot]")
            )
            game_key = ["game_id"] if hot else ["block", "game_id"]
            predictions = with_group_aggregates(
                with_values.drop("values"), game_key, hot, prediction=prediction
            )
            return predictions.groupBy(*_PLAYER_KEY).agg(
                expr("sum(share * prediction) AS explained")
            )

        solution = solve_fixed_point(
            _player_records(lineups),
            _PLAYER_KEY,
            aggregate_predictions,
            step=gradient / col("weight"),
            error_bound=sqrt(greatest(*squared_norms)) / PRIOR_GAMES,
            tolerance=tolerance,
        )
    return solution.select(
        *_PLAYER_KEY, "games", "minutes", col("value").alias("effect")
    )


def free_throw_weights(star: StarSchema) -> DataFrame:
    """Fit, per season, the free-throw weight that best aligns the two teams' possession estimates.

    Minimises the sum of squares of d + weight * f, where f is the teams' difference in free-throw attempts and
    d is their difference in all other terms. ``rms_gap`` is the RMS residual with the fitted weight, and
    ``rms_gap_default`` is the RMS residual with the warehouse's default weight.
    """
    is_valid_matchup = "(team_id, opponent_id) IN ((home_team_id, away_team_id), (away_team_id, home_team_id))"
    game_diffs = (
        star.team_games()
        .filter(is_valid_matchup)
        .dropna(subset=["season", "fga", "fta", "oreb", "turnovers"])
        .withColumn("sign", expr("if(is_home, 1D, -1D)"))
        .groupBy("game_id", "season")
        .agg(
            count("*").alias("sides"),
            expr("sum(sign * fga - sign * oreb + sign * turnovers)").alias("d"),
            expr("sum(sign * fta)").alias("f"),
        )
        .filter("sides = 2")
    )
    d = col("d")
    f = col("f")
    default_weight = FREE_THROW_WEIGHT / 100
    aggregates = alias_columns(
        games=count("*"), dd=F.sum(d * d), df=F.sum(d * f), ff=F.sum(f * f)
    )
    return (
        game_diffs.groupBy("season")
        .agg(
            *aggregates,
            sqrt(avg((d + default_weight * f) ** 2)).alias("rms_gap_default"),
        )
        .selectExpr(
            "season",
            "games",
            "0 - try_divide(df, ff) AS weight",
            "sqrt(try_divide(greatest(dd * ff - df * df, 0), ff * games)) AS rms_gap",
            "rms_gap_default",
        )
    )
