import re
from datetime import timedelta

import pytest

from boxmart.ingest import loads
from boxmart.ingest.feeds import BOX_SCORES, GAME_LISTS
from boxmart.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    PLAYER_FACTS,
    STAR_TABLES,
    TEAM_FACTS,
)
from boxmart.warehouse import jobs
from boxmart.warehouse.sightings import DimensionSpec
from boxmart.warehouse.star import DerivedStarSchema
from tests.builders import (
    AWAY,
    GAME_DATE,
    GAME,
    HOME,
    box_score,
    game_list,
    make_line,
    sides,
)
from tests.tables import index_by_key, get_physical_plan

OTHER_GAME = "0022500002"


def _values(row: dict, *columns: str) -> tuple:
    return tuple(row[column] for column in columns)


def test_team_metrics_match_hand_calculated_values(folder_of):
    star = DerivedStarSchema(
        folder_of(stg_games=[*sides(), *sides(OTHER_GAME, min=265)])
    )
    facts = index_by_key(star.read(TEAM_FACTS), "game_id", "team_id")
    metrics = (
        "possessions",
        "pace",
        "off_rating",
        "def_rating",
        "net_rating",
        "true_shooting_pct",
    )

    assert _values(facts[GAME, HOME], *metrics) == (
        93.2,
        93.2,
        118.03,
        112.66,
        5.36,
        0.6194,
    )
    assert _values(facts[GAME, AWAY], *metrics) == (
        93.2,
        93.2,
        112.66,
        118.03,
        -5.36,
        0.5731,
    )
    assert facts[OTHER_GAME, HOME]["pace"] == 84.41


def test_player_metrics_match_hand_calculated_values(folder_of):
    player_rows = [
        make_line(11, pts=25, fgm=9, fga=18, fg3m=2, fta=6),
        make_line(21, team_id=AWAY),
        make_line(12, minutes=None),
    ]
    facts = index_by_key(
        DerivedStarSchema(
            folder_of(stg_games=sides(), stg_player_box=player_rows)
        ).read(PLAYER_FACTS),
        "player_id",
    )
    metrics = {
        key: _values(row, "min", "true_shooting_pct", "efg_pct", "is_home")
        for key, row in facts.items()
    }
    assert metrics == {
        11: (26.683, 0.6056, 0.5556, True),
        21: (26.683, None, None, False),
    }


def test_resolves_home_team_when_both_rows_have_same_matchup(folder_of):
    team_rows = [
        *sides(),
        *sides(OTHER_GAME, matchup="HOM vs. AWY"),
        *sides("0022500003", matchup="AWY @ HOM"),
    ]
    games = DerivedStarSchema(folder_of(stg_games=team_rows)).read(DIM_GAMES).collect()
    assert [(game.home_team_id, game.away_team_id) for game in games] == [
        (HOME, AWAY)
    ] * 3


def test_empty_staging_builds_empty_tables_with_declared_schema(new_store):
    warehouse = new_store()
    jobs.build(new_store(), warehouse)
    assert [row.row_count for row in jobs.summarise_tables(warehouse).collect()] == [
        0
    ] * 5
    assert all(
        dict(warehouse.read(table).dtypes) == table.types for table in STAR_TABLES
    )


def test_parquet_files_match_declared_schema(folder_of, new_store):
    warehouse = new_store()
    jobs.build(
        new_store(folder_of(stg_games=sides(), stg_player_box=[make_line()])), warehouse
    )
    for table in STAR_TABLES:
        assert (
            dict(
                warehouse.spark.read.parquet(*warehouse.read(table).inputFiles()).dtypes
            )
            == table.types
        )


def test_build_shuffles_player_facts_once_and_prunes_names_from_latest_game_lookup(
    folder_of, new_store, written_plans
):
    team_rows = [*sides(), *sides(OTHER_GAME, game_date=GAME_DATE - timedelta(1))]
    player_rows = [
        make_line(11),
        make_line(11, OTHER_GAME, team_id=AWAY, first_name="Former"),
        make_line(11, "0022500003", team_id=AWAY),
    ]
    warehouse = new_store()
    jobs.build(
        new_store(folder_of(stg_games=team_rows, stg_player_box=player_rows)),
        warehouse,
        [DIM_PLAYERS, PLAYER_FACTS],
    )

    (facts_plan,) = (
        plan for plan in written_plans if "efg_pct" in plan or "minutes" in plan
    )
    assert "REBALANCE" not in facts_plan
    assert "player_id" in written_plans[0] and "family_name" not in written_plans[0]
    assert list(map(tuple, warehouse.read(DIM_PLAYERS).collect())) == [
        (11, "Sam Number11", None, HOME)
    ]


class TestRefresh:
    """Test refresh after a load invalidates one game's matchup and corrects three of its box score rows.

    A second game is left unchanged.
    """

    TABLES = (DIM_GAMES, PLAYER_FACTS)

    @pytest.fixture
    def stores(self, folder_of, new_store):
        source = folder_of(
            stg_games=[*sides(), *sides(OTHER_GAME)],
            stg_player_box=[make_line(11), make_line(12), make_line(11, OTHER_GAME)],
            game_list_payloads=[game_list(1, sides(matchup="HOM - AWY"))],
            box_score_payloads=[
                box_score(
                    1, [make_line(11, pts=5), make_line(12, minutes=""), make_line(13)]
                )
            ],
        )
        staging = new_store(source)
        warehouse = new_store()
        jobs.build(staging, warehouse, self.TABLES)
        loads.load(source, staging, [GAME_LISTS, BOX_SCORES])
        return staging, warehouse

    def _refresh(self, stores, **options) -> list[tuple]:
        results = jobs.refresh(*stores, self.TABLES, **options)
        return [
            (result.inserted, result.updated, result.retained) for result in results
        ]

    def test_upserts_and_retains_stale_rows_until_rebuild(self, stores):
        _, warehouse = stores
        assert self._refresh(stores) == [(0, 0, 1), (1, 1, 1)]
        points = {
            (row.game_id, row.player_id): row.pts
            for row in warehouse.read(PLAYER_FACTS).collect()
        }
        assert points == {
            (GAME, 11): 5,
            (GAME, 12): 0,
            (GAME, 13): 0,
            (OTHER_GAME, 11): 0,
        }

        files_before = sorted(warehouse.read(PLAYER_FACTS).inputFiles())
        assert self._refresh(stores) == [(0, 0, 1), (0, 0, 1)]
        assert self._refresh(stores, full=True) == [(0, 0, 1), (0, 0, 1)]
        assert sorted(warehouse.read(PLAYER_FACTS).inputFiles()) == files_before

        jobs.build(*stores, self.TABLES)
        assert [row.game_id for row in warehouse.read(PLAYER_FACTS).collect()] == [
            OTHER_GAME
        ]

    def test_row_state_skips_change_join_for_unchanged_games(self, stores):
        _, warehouse = stores
        _, refresh_result = jobs.refresh(*stores, self.TABLES)
        warehouse.compact()
        row_state_df = jobs.with_row_state(warehouse, refresh_result)
        assert re.search(
            "BroadcastHashJoin.*_word.*LeftAnti", get_physical_plan(row_state_df)
        )
        assert sorted(
            (row.game_id, row.player_id, row.row_state)
            for row in row_state_df.collect()
        ) == [
            (GAME, 11, "updated"),
            (GAME, 12, "retained"),
            (GAME, 13, "inserted"),
            (OTHER_GAME, 11, "unchanged"),
        ]


def test_dimensions_refresh_incrementally_and_scan_history_only_for_backdated_games(
    folder_of, new_store, monkeypatch
):
    tables = (DIM_GAMES, DIM_TEAMS, DIM_PLAYERS)
    history_calls = []
    original_history = DimensionSpec._history
    monkeypatch.setattr(
        DimensionSpec,
        "_history",
        lambda *args: history_calls.append(args) or original_history(*args),
    )
    staging = new_store(
        folder_of(stg_games=sides(), stg_player_box=[make_line(11), make_line(12)])
    )
    warehouse = new_store()
    jobs.refresh(staging, warehouse, tables)

    def load_and_refresh(feeds, **landing_tables) -> tuple:
        history_calls.clear()
        loads.load(folder_of(**landing_tables), staging, feeds)
        jobs.refresh(staging, warehouse, tables)
        team_by_player = {
            row.player_id: row.team_id for row in warehouse.read(DIM_PLAYERS).collect()
        }
        return (
            team_by_player,
            index_by_key(warehouse.read(DIM_TEAMS), "team_id")[HOME]["full_name"],
            len(history_calls),
        )

    def make_game_list_payloads(fetch_id: int, day_offset: int) -> list[dict]:
        renamed_rows = sides(
            OTHER_GAME, game_date=GAME_DATE + timedelta(day_offset), team_name="Renamed"
        )
        return [game_list(fetch_id, renamed_rows, hour=fetch_id)]

    trade_payloads = [
        box_score(1, [make_line(11, team_id=AWAY), make_line(13)], OTHER_GAME)
    ]
    later_result = load_and_refresh(
        [GAME_LISTS, BOX_SCORES],
        game_list_payloads=make_game_list_payloads(1, day_offset=1),
        box_score_payloads=trade_payloads,
    )
    assert later_result == ({11: AWAY, 12: HOME, 13: HOME}, "Renamed", 0)

    backdated_result = load_and_refresh(
        [GAME_LISTS], game_list_payloads=make_game_list_payloads(2, day_offset=-1)
    )
    assert backdated_result == ({11: HOME, 12: HOME, 13: HOME}, "Hometon Herons", 2)

    version = warehouse.version
    jobs.refresh(staging, warehouse, tables)
    assert warehouse.version == version
    assert not any(
        result.inserted or result.updated
        for result in jobs.refresh(staging, warehouse, tables, full=True)
    )
