"""Tests for the ML models: holdout accuracy, look-ahead leakage, and minimal or empty input."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from boxmart.models import queries
from boxmart.schemas import STG_GAMES, STG_PLAYER_BOX
from tests.builders import GAME_DATE, make_line, sides
from tests.tables import index_by_key, read_rows, collect_rows, run_sql_spec

GAME_IDS = [f"00225{i:05d}" for i in range(25)]
SCHEDULE = [
    side
    for i, game_id in enumerate(GAME_IDS)
    for side in sides(game_id, game_date=GAME_DATE + timedelta(days=i))
]


def _mean_squared_error(rows: list[dict], label_col: str, predict) -> float:
    return np.mean([(row[label_col] - predict(row)) ** 2 for row in rows])


def test_home_win_model_beats_base_rate(spark, sample_dir):
    results = index_by_key(read_rows(sample_dir, STG_GAMES), "game_id", "team_id")
    games = collect_rows(run_sql_spec("dim_games", sample_dir))
    train_games = [game for game in games if game["game_date"] < queries.CUTOFF_DATE]
    train_labels = [
        results[game["game_id"], game["home_team_id"]]["wl"] for game in train_games
    ]
    base_rate = np.mean([label == "W" for label in train_labels if label is not None])

    forecasts = collect_rows(queries.predict_home_win(spark, sample_dir))
    assert len(forecasts) == len(games) - len(train_labels)
    assert all(0 < row["home_win_prob"] < 1 for row in forecasts)
    labelled_rows = [row for row in forecasts if row["home_won"] is not None]
    model_error = _mean_squared_error(
        labelled_rows, "home_won", lambda row: row["home_win_prob"]
    )
    assert model_error < 0.95 * _mean_squared_error(
        labelled_rows, "home_won", lambda _: base_rate
    )


def test_points_forecast_beats_rolling_average(spark, sample_dir):
    points_by_player, baselines = {}, {}
    sort_keys = [("game_date", "ascending"), ("game_id", "ascending")]
    for row in collect_rows(
        run_sql_spec("fact_player_game_stats", sample_dir).sort_by(sort_keys)
    ):
        prior_points = points_by_player.setdefault(row["player_id"], [])
        if len(prior_points) >= 10 and row["game_date"] >= queries.CUTOFF_DATE:
            baselines[row["game_id"], row["player_id"]] = sum(prior_points[-10:]) / 10
        prior_points.append(row["pts"])

    forecasts = collect_rows(queries.forecast_player_points(spark, sample_dir))
    assert {
        key: row["baseline_pts"]
        for key, row in index_by_key(forecasts, "game_id", "player_id").items()
    } == baselines
    assert all(0 <= row["predicted_pts"] < math.inf for row in forecasts)
    model_error = _mean_squared_error(
        forecasts, "pts", lambda row: row["predicted_pts"]
    )
    assert model_error < 0.97 * _mean_squared_error(
        forecasts, "pts", lambda row: row["baseline_pts"]
    )


@pytest.mark.parametrize(
    ("query", "shown"),
    [
        (queries.predict_home_win, ["game_id", "home_win_prob"]),
        (queries.forecast_player_points, ["game_id", "player_id", "predicted_pts"]),
    ],
)
def test_forecast_does_not_leak_same_day_or_future_data(
    spark, dirty_dir, folder_of, query, shown
):
    staged_games = read_rows(dirty_dir, STG_GAMES)
    lines = read_rows(dirty_dir, STG_PLAYER_BOX)
    box_game_ids = {row["game_id"] for row in lines}
    cutoff = min(
        row["game_date"]
        for row in staged_games
        if row["game_date"] > date(2026, 2, 1) and row["game_id"] in box_game_ids
    )
    perturbed_ids = {
        row["game_id"] for row in staged_games if row["game_date"] >= cutoff
    }
    perturbed_source = folder_of(
        stg_games=[
            row | {"pts": 1, "wl": "L"} if row["game_id"] in perturbed_ids else row
            for row in staged_games
        ],
        stg_player_box=[
            row | {"pts": 70, "fga": 1} if row["game_id"] in perturbed_ids else row
            for row in lines
        ],
    )
    first_game_id = min(
        row["game_id"]
        for row in staged_games
        if row["game_date"] == cutoff and row["game_id"] in box_game_ids
    )
    predicate = f"game_date < '{cutoff}' OR game_id = '{first_game_id}'"
    before, after = (
        query(spark, path).filter(predicate).select(*shown).collect()
        for path in (dirty_dir, perturbed_source.path)
    )
    assert first_game_id in {row.game_id for row in before}
    assert sorted(before) == sorted(after)


def test_position_imputation_is_accurate_for_held_out_players(spark, sample_dir):
    players = collect_rows(queries.impute_player_position(spark, sample_dir))
    held_out = [row for row in players if row["role"] == "test"]
    assert len(held_out) >= 40 and all(row["player_id"] % 5 == 0 for row in held_out)
    assert (
        np.mean(
            [row["predicted_position"] == row["known_position"] for row in held_out]
        )
        >= 0.8
    )
    assert {row["predicted_position"] for row in players} == {"G", "F", "C"}
    assert all(
        (row["role"] == "unlabelled") == (row["known_position"] is None)
        for row in players
    )


def test_per_36_features_are_computed_for_players_with_at_least_20_games_played(
    spark, folder_of
):
    stats = {"pts": 10, "reb": 4, "ast": 3, "stl": 1, "blk": 2, "fg3a": 5}
    lines = [
        *(
            make_line(11, game_id, minutes="18:00", **stats)
            for game_id in GAME_IDS[:20]
        ),
        *(
            make_line(12, game_id, minutes="12:00" if i else "36", pts=6)
            for i, game_id in enumerate(GAME_IDS[:22])
        ),
        *(
            make_line(13, game_id, minutes="18:00" if i < 19 else "0", **stats)
            for i, game_id in enumerate(GAME_IDS)
        ),
    ]
    input_dir = folder_of(stg_games=SCHEDULE, stg_player_box=lines).path
    features = index_by_key(queries.player_role_clusters(spark, input_dir), "player_id")
    assert (
        features.keys()
        == index_by_key(
            queries.impute_player_position(spark, input_dir), "player_id"
        ).keys()
        == {11, 12}
    )
    assert [features[11][f"{stat}_36"] for stat in stats] == [20, 8, 6, 2, 4, 10]
    assert features[12]["pts_36"] == 16.5


def test_role_clusters_are_compact_converged_and_reproducible(spark, sample_dir):
    players = (
        queries.player_role_clusters(spark, sample_dir).orderBy("player_id").collect()
    )
    features = np.array([row[1:-1] for row in players])
    clusters = np.array([row.cluster for row in players])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == clusters) >= 0.95
    assert ((scaled_features - centroids[clusters]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2
    assert (
        queries.player_role_clusters(spark, sample_dir).orderBy("player_id").collect()
        == players
    )


def test_anomaly_detection_flags_only_injected_errors(spark, folder_of):
    rng = np.random.default_rng(5)
    rates_by_player = {
        11: {"ast": 14, "dreb": 3, "blk": 0.2},
        12: {"ast": 1, "dreb": 11, "blk": 3},
    }
    lines = {}
    for game_id in GAME_IDS:
        for player_id, rates in rates_by_player.items():
            stats = {stat: int(rng.poisson(rate)) for stat, rate in rates.items()}
            lines[game_id, player_id] = make_line(
                player_id, game_id, reb=stats["dreb"], **stats
            )
    lines |= {
        (game_id, 14): make_line(14, game_id, fga=int(rng.poisson(28)))
        for game_id in GAME_IDS
    }
    lines[GAME_IDS[0], 11].update(ast=0, blk=14)
    lines[GAME_IDS[1], 11].update(reb=4, dreb=0)
    lines[GAME_IDS[1], 12].update(reb=40)
    lines[GAME_IDS[2], 12].update(pf=-1)
    lines[GAME_IDS[3], 12].update(ast=30, pts=1)
    lines[GAME_IDS[4], 14].update(fga=0)
    new_player_line = make_line(13, GAME_IDS[0], blk=9)

    source = folder_of(
        stg_games=SCHEDULE, stg_player_box=[*lines.values(), new_player_line]
    )
    anomalies_df = queries.stat_line_anomalies(spark, source.path).select(
        "game_id", "player_id", "stat", "reason"
    )
    assert sorted(map(tuple, anomalies_df.collect())) == [
        (GAME_IDS[0], 11, "blk", "unusually_high"),
        (GAME_IDS[1], 11, "reb", "rebounds_do_not_add_up"),
        (GAME_IDS[1], 12, "reb", "rebounds_do_not_add_up"),
        (GAME_IDS[2], 12, "pf", "negative_count"),
        (GAME_IDS[4], 14, "fga", "unusually_low"),
    ]


def test_models_fall_back_to_defaults_without_usable_training_data(spark, folder_of):
    lines = [
        make_line(player_id, game_id, pts=4)
        for game_id in GAME_IDS
        for player_id in (11, 12)
    ]
    input_dir = folder_of(stg_games=SCHEDULE, stg_player_box=lines).path
    assert {
        row.home_win_prob
        for row in queries.predict_home_win(spark, input_dir).collect()
    } == {0.5}
    assert {
        row.predicted_pts
        for row in queries.forecast_player_points(spark, input_dir).collect()
    } == {4}
    assert [
        row.predicted_position
        for row in queries.impute_player_position(spark, input_dir).collect()
    ] == [None] * 2
    assert [
        row.cluster for row in queries.player_role_clusters(spark, input_dir).collect()
    ] == [0, 0]


@pytest.mark.parametrize(
    "query",
    [
        queries.win_strength,
        queries.adjusted_plus_minus,
        queries.player_role_clusters,
        queries.stat_line_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, folder_of, query):
    assert query(spark, folder_of().path).collect() == []
