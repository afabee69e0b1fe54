"""Test the rating models against dense NumPy solutions of their defining equations."""

import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, spark_partition_id

from boxmart.models import fixed_point, queries, ratings
from boxmart.operators.groups import GROUP_ROWS_SETTING
from tests.builders import away_side, home_side, make_line
from tests.tables import index_by_key, collect_rows, run_sql_spec, write_input_tables


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory) -> str:
    """Write two seasons of skewed data and return the input directory.

    One team plays and wins a third of all games, two teams only play each other, and one game holds a third of
    all box score rows.
    """
    rng = random.Random(11)
    matchups = [(1, rng.randint(2, 9)) for _ in range(70)] + [(20, 21)] * 60
    matchups += [tuple(rng.sample(range(2, 10), 2)) for _ in range(80)]
    team_rows, player_rows = [], []
    for i, (home, away) in enumerate(matchups):
        game_id = f"00{4 if i % 50 == 7 else 2}25{i:05d}"
        season_id = "bad" if i % 50 == 9 else "22024" if i % 4 == 0 else "22025"
        points = None if i % 50 == 11 else 140 if home == 1 else rng.randint(98, 112)
        team_rows += [
            home_side(game_id, team_id=home, season_id=season_id, pts=points),
            away_side(game_id, team_id=away, season_id=season_id),
        ]
        if i % 50 == 13:
            team_rows.append(away_side(game_id, team_id=0, season_id=season_id, pts=90))
        player_rows += [
            make_line(
                10 * team + slot,
                game_id,
                team_id=team,
                minutes=rng.choice(["--", "0", "8:20", "31", "40:05"]),
            )
            for team in (home, away, 404)
            for slot in range(0 if i % 50 == 15 and team == away else 7)
        ]
    player_rows += [
        make_line(10_000 + i, "0022500001", team_id=1, minutes="0:01")
        for i in range(len(player_rows) // 2)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("league"),
        stg_games=team_rows,
        stg_player_box=player_rows,
    )


def _get_regular_season_facts(input_dir: str) -> list[dict]:
    return [
        row
        for row in collect_rows(run_sql_spec("seasonal_team_facts", input_dir))
        if row["season_type"] == "regular"
    ]


def _one_hot_encode_matchups(
    facts: list[dict],
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the sorted (season, team_id) keys and one-hot matrices of each fact's team and opponent."""
    teams = sorted({(row["season"], row["team_id"]) for row in facts})
    team_idx, opp_idx = (
        [teams.index((row["season"], row[col])) for row in facts]
        for col in ("team_id", "opponent_id")
    )
    return teams, np.eye(len(teams))[team_idx], np.eye(len(teams))[opp_idx]


def _get_column_values(rows_by_key: dict, keys: list[tuple], column: str) -> list:
    assert sorted(rows_by_key) == keys
    return [rows_by_key[key][column] for key in keys]


def test_adjusted_net_ratings(spark, league_dir):
    facts = [
        row
        for row in _get_regular_season_facts(league_dir)
        if row["net_rating"] is not None
    ]
    teams, team_matrix, opp_matrix = _one_hot_encode_matchups(facts)
    games = team_matrix.sum(axis=0)
    net_rating_sums = team_matrix.T @ [row["net_rating"] for row in facts]
    expected = np.linalg.solve(
        np.diag(games + 10) - team_matrix.T @ opp_matrix, net_rating_sums
    )

    actual = index_by_key(
        queries.adjusted_net_rating(spark, league_dir), "season", "team_id"
    )
    assert _get_column_values(actual, teams, "games") == games.tolist()
    assert _get_column_values(actual, teams, "net_rating") == pytest.approx(
        net_rating_sums / games
    )
    assert _get_column_values(actual, teams, "adjusted_rating") == pytest.approx(
        expected, abs=0.01
    )
    assert _get_column_values(actual, teams, "schedule_strength") == pytest.approx(
        team_matrix.T @ opp_matrix @ expected / games, abs=0.01
    )


def test_win_strengths(spark, league_dir):
    scored_facts = [
        row
        for row in _get_regular_season_facts(league_dir)
        if None not in (row["pts"], row["opp_pts"])
    ]
    facts = [row for row in scored_facts if row["pts"] != row["opp_pts"]]
    teams, team_matrix, opp_matrix = _one_hot_encode_matchups(facts)
    wins = team_matrix.T @ [row["pts"] > row["opp_pts"] for row in facts]
    matchup_counts = team_matrix.T @ opp_matrix
    strengths = np.ones(len(teams))
    for _ in range(5000):
        strengths = (wins + 5) / (
            10 / (strengths + 1)
            + (matchup_counts / np.add.outer(strengths, strengths)).sum(axis=1)
        )

    actual = index_by_key(queries.win_strength(spark, league_dir), "season", "team_id")
    assert (
        _get_column_values(actual, teams, "games") == team_matrix.sum(axis=0).tolist()
    )
    assert _get_column_values(actual, teams, "wins") == wins.tolist()
    assert _get_column_values(actual, teams, "strength") == pytest.approx(
        strengths, rel=0.01
    )


def test_win_strengths_converge_when_each_team_sweeps_the_next(spark, tmp_path):
    num_teams, series_length = 40, 300
    games = [
        (f"00225{team * series_length + i:05d}", team)
        for team in range(num_teams - 1)
        for i in range(series_length)
    ]
    team_rows = [home_side(game_id, team_id=team) for game_id, team in games]
    team_rows += [away_side(game_id, team_id=team + 1) for game_id, team in games]
    wins = np.diag(np.full(num_teams - 1, series_length), 1)
    log_strengths = np.zeros(num_teams)
    for _ in range(200):
        win_probs = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        probs_vs_avg = 1 / (1 + np.exp(-log_strengths))
        gradient = (
            (wins - (wins + wins.T) * win_probs).sum(axis=1) + 5 - 10 * probs_vs_avg
        )
        pair_weights = (wins + wins.T) * win_probs * win_probs.T
        neg_hessian = (
            np.diag(pair_weights.sum(axis=1) + 10 * probs_vs_avg * (1 - probs_vs_avg))
            - pair_weights
        )
        log_strengths += np.linalg.solve(neg_hessian, gradient) / 4

    actual = index_by_key(
        queries.win_strength(spark, write_input_tables(tmp_path, stg_games=team_rows)),
        "team_id",
    )
    assert [actual[team]["strength"] for team in range(num_teams)] == pytest.approx(
        np.exp(log_strengths), rel=0.01, abs=0
    )


def _get_regression_games(input_dir: str) -> list[tuple[dict, list[dict], list[dict]]]:
    """Return (home team fact, home player rows, away player rows) for each game in the regression."""
    lineups = defaultdict(list)
    for row in collect_rows(run_sql_spec("fact_player_game_stats", input_dir)):
        if (row["min"] or 0) > 0:
            lineups[row["game_id"], row["team_id"]].append(row)
    games = index_by_key(
        run_sql_spec("dim_games", input_dir), "game_id", "home_team_id", "away_team_id"
    )
    candidates = [
        (
            fact,
            lineups[fact["game_id"], fact["team_id"]],
            lineups[fact["game_id"], fact["opponent_id"]],
        )
        for fact in _get_regular_season_facts(input_dir)
        if (fact["game_id"], fact["team_id"], fact["opponent_id"]) in games
        and fact["net_rating"] is not None
    ]
    return [game for game in candidates if all(game)]


@pytest.mark.parametrize("group_rows", [10_000, 100], ids=["by window", "hot game"])
def test_adjusted_plus_minus(spark, league_dir, settings, written_plans, group_rows):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(GROUP_ROWS_SETTING, group_rows)
    games = _get_regression_games(league_dir)
    players = sorted(
        {
            (fact["season"], row["player_id"])
            for fact, home, away in games
            for row in home + away
        }
    )
    player_index = {player: i for i, player in enumerate(players)}
    minutes, shares = np.zeros((2, len(games), len(players)))
    for game_idx, (fact, home, away) in enumerate(games):
        for sign, lineup in ((1, home), (-1, away)):
            columns = [player_index[fact["season"], row["player_id"]] for row in lineup]
            minutes[game_idx, columns] = [row["min"] for row in lineup]
            shares[game_idx, columns] = (
                sign * 5 * minutes[game_idx, columns] / minutes[game_idx, columns].sum()
            )
    targets, seasons = (
        np.array([fact[name] for fact, _, _ in games])
        for name in ("net_rating", "season")
    )
    centred_targets = targets - [
        targets[seasons == season].mean() for season in seasons
    ]
    effects = np.linalg.solve(
        shares.T @ shares + 10 * np.eye(len(players)), shares.T @ centred_targets
    )

    actual = index_by_key(
        queries.adjusted_plus_minus(spark, league_dir), "season", "player_id"
    )
    assert (
        _get_column_values(actual, players, "games")
        == (minutes > 0).sum(axis=0).tolist()
    )
    assert _get_column_values(actual, players, "minutes") == pytest.approx(
        minutes.sum(axis=0)
    )
    assert _get_column_values(actual, players, "effect") == pytest.approx(
        effects, abs=0.05
    )
    if group_rows == 10_000:
        scan_to_agg_match = re.search(
            r"partial_sum\(\(share.*?InMemoryTableScan", written_plans[-1], re.DOTALL
        )
        assert "Exchange" not in scan_to_agg_match[0]


def test_block_count_scales_with_input_with_one_block_per_partition(
    spark, tmp_path, settings, monkeypatch
):
    settings(GROUP_ROWS_SETTING, 10)
    game_ids = [
        f"00225{i:05d}" for i in range(8 * spark.sparkContext.defaultParallelism)
    ]
    input_dir = write_input_tables(
        tmp_path,
        stg_games=[
            make_side(game_id)
            for game_id in game_ids
            for make_side in (home_side, away_side)
        ],
        stg_player_box=[
            make_line(player, game_id, team_id=1 + player % 2)
            for game_id in game_ids
            for player in range(10)
        ],
    )
    partition_stats = []
    original_player_records = ratings._player_records

    def spy_player_records(lineups_df):
        partition_stats.extend(
            lineups_df.groupBy(spark_partition_id())
            .agg(count_distinct("block"), count("*"))
            .collect()
        )
        return original_player_records(lineups_df)

    monkeypatch.setattr(ratings, "_player_records", spy_player_records)
    assert [
        row.games for row in queries.adjusted_plus_minus(spark, input_dir).collect()
    ] == [len(game_ids)] * 10
    assert partition_stats and all(
        num_blocks == 1 and num_rows <= 60
        for _, num_blocks, num_rows in partition_stats
    )


def _solve_cyclic_system(spark, size: int):
    """Solve the cyclic system x[i] = i % 2 + x[i - 1] / 2, giving 4/3 for odd ids and 2/3 for even ids."""
    step = expr("id % 2 + before / 2 - value")
    return fixed_point.solve_fixed_point(
        spark.range(size).withColumn("weight", lit(1)),
        ["id"],
        gather=lambda df: df.selectExpr(f"(id + 1) % {size} AS id", "value AS before"),
        step=step,
        error_bound=2 * F.max(F.abs(step)),
        tolerance=1e-6,
    )


def test_solver_converges_on_large_system(spark):
    converged_df = _solve_cyclic_system(spark, 40_000).filter(
        "abs(value - (2 + 2 * (id % 2)) / 3) <= 1e-6"
    )
    assert converged_df.count() == 40_000


def test_solver_keeps_only_last_iteration_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rating*"))
    _solve_cyclic_system(spark, 4)
    assert len(set(checkpoint_dir.glob("*/rating*")) - checkpoints_before) == 1
