from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from boxmart.functions.seasons import yesterday
from boxmart.marts import league, pages, players, queries, teams
from boxmart.marts.distributions import PERCENTILES
from boxmart.operators.groups import GROUP_ROWS_SETTING
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store
from boxmart.warehouse import jobs
from boxmart.warehouse.star import DerivedStarSchema, StoredStar
from tests.builders import GAME_DATE, GAME, HOME, make_line, sides
from tests.tables import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    collect_rows,
    run_sql_spec,
)


@pytest.fixture(scope="module")
def stored_star(spark, dirty_dir, tmp_path_factory) -> StoredStar:
    staging = Store(
        spark, str(tmp_path_factory.mktemp("staging")), Folder(spark, dirty_dir)
    )
    warehouse = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    jobs.build(staging, warehouse)
    return StoredStar(warehouse)


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (teams.season_to_date, "team_season_to_date"),
        (players.game_log, "player_game_log"),
        (league.scoreboard, "daily_scoreboard"),
    ],
)
def test_reports_from_stored_warehouse_match_sql_specs(
    stored_star, dirty_dir, report, name
):
    assert_same_rows(report(stored_star), run_sql_spec(name, dirty_dir))


def test_team_filter_is_pushed_down_to_scan(stored_star):
    assert "EqualTo(team_id,1)" in get_physical_plan(
        teams.game_log(stored_star).filter("team_id = 1")
    )


@pytest.mark.parametrize(
    ("entity", "reports", "wanted"), [("team", teams, HOME), ("player", players, 11)]
)
def test_game_log_for_single_non_skewed_key_is_not_materialized(
    stored_star, dirty_dir, settings, written_plans, entity, reports, wanted
):
    expected = [
        row
        for row in collect_rows(run_sql_spec(f"{entity}_game_log", dirty_dir))
        if row[f"{entity}_id"] == wanted
    ]
    settings(GROUP_ROWS_SETTING, len(expected))
    settings("spark.sql.shuffle.partitions", 256)
    log_df = reports.game_log(stored_star, **{f"{entity}_id": wanted})
    assert not written_plans
    assert f"EqualTo({entity}_id,{wanted})" in get_physical_plan(log_df)
    assert_same_rows(log_df, expected)


def test_window_size_and_minimum_games_are_configurable(folder_of):
    game_dates = {f"002250000{i}": GAME_DATE + timedelta(days=i) for i in range(4)}
    shooting_stats = [{"pts": 2, "fga": 1}, {}, {}, {"pts": 3, "fga": 3}]
    star = DerivedStarSchema(
        folder_of(
            stg_games=[
                side
                for game_id, day in game_dates.items()
                for side in sides(game_id, game_date=day)
            ],
            stg_player_box=[
                make_line(11, game_id, **stats)
                for game_id, stats in zip(game_dates, shooting_stats)
            ],
        )
    )
    log_rows = players.game_log(star, window=2).orderBy("game_no").collect()
    assert [(row.roll_pts, row.roll_ts) for row in log_rows] == [
        (None, None),
        (1, 1),
        (0, None),
        (1.5, 0.5),
    ]
    assert [row.label for row in players.listing(star, least_games=4).collect()] == [
        "Sam Number11 · HOM"
    ]


def test_scoreboard_defaults_to_yesterday(folder_of):
    staged_games = [
        *sides(game_date=yesterday()),
        *sides("0022500002", game_date=yesterday() - timedelta(days=1)),
    ]
    star = DerivedStarSchema(
        folder_of(
            stg_games=staged_games,
            stg_player_box=[make_line(12, pts=30), make_line(11, pts=30)],
        )
    )
    (game,) = league.get_scoreboard(star).collect()
    assert (game.game_id, game.home_pts, game.away_pts, game.top_scorer_id) == (
        GAME,
        110,
        105,
        11,
    )


@pytest.mark.parametrize(
    ("entity", "publish", "wanted"),
    [("team", pages.publish_teams, HOME), ("player", pages.publish_players, 11)],
)
def test_page_is_served_from_published_tables(
    spark, stored_star, dirty_dir, new_store, entity, publish, wanted
):
    serving_store = new_store()
    publish(stored_star, serving_store)
    page = pages.Page(Store(spark, serving_store.root), entity)

    sections = page.serve(wanted, "playoffs")
    full_log = run_sql_spec(f"{entity}_game_log", dirty_dir)
    expected = [
        row
        for row in collect_rows(full_log)
        if (row[f"{entity}_id"], row["season_type"]) == (wanted, "playoffs")
    ]
    assert_same_rows(sections["log"].select(*full_log.column_names), expected)
    assert sections["summary"].first().games == len(expected) == 12
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(sections["log"])
    assert all(
        page.serve(wanted, "playin")[section].isEmpty()
        for section in ("summary", "log", "splits")
    )


def test_player_log_is_published_with_one_shuffle_and_no_join(
    spark, folder_of, written_plans
):
    queries.player_deep_dive_page(
        spark, folder_of(stg_games=sides(), stg_player_box=[make_line()]).path
    )
    (log_plan,) = (plan for plan in written_plans if "game_no" in plan)
    assert log_plan.count("Exchange") == 1 and "Join" not in log_plan


def test_published_log_matches_spec_with_skewed_and_non_skewed_keys(
    folder_of, new_store, settings
):
    game_dates = {f"00225000{i:02d}": GAME_DATE + timedelta(days=i) for i in range(12)}
    source = folder_of(
        stg_games=[
            side
            for game_id, day in game_dates.items()
            for side in sides(game_id, game_date=day)
        ],
        stg_player_box=[
            make_line(12),
            *(make_line(11, game_id, pts=i) for i, game_id in enumerate(game_dates)),
        ],
    )
    settings(GROUP_ROWS_SETTING, 5)
    log_df = pages.publish_players(
        players.with_enriched_facts(DerivedStarSchema(source)), new_store()
    ).read("log")
    expected = run_sql_spec("player_game_log", source.path)
    assert_same_rows(log_df.select(*expected.column_names), expected)


def test_unpublished_page_raises_lookup_error(new_store):
    with pytest.raises(LookupError, match="no team page"):
        pages.Page(new_store(), "team").serve(HOME)


def test_approx_active_players_is_close_to_exact_counts(spark, sample_dir):
    estimates = index_by_key(
        queries.approx_active_players(spark, sample_dir), "level", "period"
    )
    exact = index_by_key(
        run_sql_spec("exact_active_players", sample_dir), "level", "period"
    )
    assert estimates.keys() == exact.keys()
    for period, counts in exact.items():
        assert estimates[period]["lines"] == counts["lines"]
        for column in ("players", "teams", "games"):
            assert estimates[period][column] == pytest.approx(
                counts[column], rel=0.05, abs=2
            )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, sample_dir):
    values_by_group = defaultdict(list)
    for row in collect_rows(
        run_sql_spec("range_checked_values", sample_dir).sort_by("value")
    ):
        values_by_group[row["metric"], row["season_type"]].append(row["value"])

    estimates = index_by_key(
        queries.approx_metric_quantiles(spark, sample_dir),
        "metric",
        "season_type",
        "percentile",
    )
    assert estimates.keys() == {
        (*group, percentile) for group in values_by_group for percentile in PERCENTILES
    }
    for (*group, percentile), row in estimates.items():
        values = values_by_group[tuple(group)]
        quantile = percentile / 100
        assert row["n"] == len(values) and row["value"] in values
        assert bisect_left(values, row["value"]) <= (quantile + 0.001) * len(values) + 1
        assert (
            bisect_right(values, row["value"]) >= (quantile - 0.001) * len(values) - 1
        )
