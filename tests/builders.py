"""Test data builders for staging rows and source responses. All teams, players and statistics are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

from boxmart.ingest.feeds import (
    GAME_LISTS,
    PLAYER_FIELDS,
    ROSTERS,
    STANDINGS,
    STATISTICS_FIELDS,
    Feed,
)
from boxmart.schemas import LINE_COUNTS, TEAM_COUNTS

GAME = "0022500001"
GAME_DATE = date(2026, 1, 15)
SEASON = "2025-26"
HOME, AWAY = 1, 2
MORNING = datetime(2026, 1, 16, 8, tzinfo=UTC)


def home_side(game_id: str = GAME, **overrides) -> dict:
    return {
        "game_id": game_id,
        "team_id": HOME,
        "season_id": "22025",
        "game_date": GAME_DATE,
        "team_abbreviation": "HOM",
        "team_name": "Hometon Herons",
        "matchup": "HOM vs. AWY",
        "wl": "W",
        **dict.fromkeys(TEAM_COUNTS, 0),
        **{"min": 240, "pts": 110, "fga": 80, "fta": 20, "oreb": 10, "tov": 15},
        "plus_minus": 5.0,
        "ingested_at": MORNING,
        **overrides,
    }


def away_side(game_id: str = GAME, **overrides) -> dict:
    team = {
        "team_id": AWAY,
        "team_abbreviation": "AWY",
        "team_name": "Awayville Avocets",
    }
    result = {"matchup": "AWY @ HOM", "wl": "L", "plus_minus": -5.0}
    stats = {"pts": 105, "fga": 85, "fta": 15, "oreb": 12, "tov": 13}
    return home_side(game_id, **team | result | stats | overrides)


def sides(game_id: str = GAME, **overrides) -> list[dict]:
    return [home_side(game_id, **overrides), away_side(game_id, **overrides)]


def make_line(player_id: int = 11, game_id: str = GAME, **overrides) -> dict:
    return {
        "game_id": game_id,
        "player_id": player_id,
        "team_id": HOME,
        "team_tricode": "HOM",
        "first_name": "Sam",
        "family_name": f"Number{player_id}",
        "position": None,
        "comment": None,
        "minutes": "26:41",
        **dict.fromkeys(LINE_COUNTS, 0),
        "plus_minus": 0.0,
        "ingested_at": MORNING,
        **overrides,
    }


def make_rosters(game_id: str = GAME, size: int = 8, **overrides) -> list[dict]:
    """Build valid box-score rows for both teams in a game. Home player ids start at 11, away player ids at 21."""
    stats = {
        "fgm": 5,
        "fga": 10,
        "fg3m": 1,
        "fg3a": 3,
        "ftm": 2,
        "fta": 2,
        "pts": 13,
    } | overrides
    return [
        make_line(
            10 * team_id + number,
            game_id,
            team_id=team_id,
            team_tricode=tricode,
            **stats,
        )
        for team_id, tricode in ((HOME, "HOM"), (AWAY, "AWY"))
        for number in range(1, size + 1)
    ]


def make_tabular_payload(feed: Feed, rows: list[dict]) -> dict:
    """Build a tabular response payload from staging rows."""
    row_set = [[row.get(column) for column in feed.fields.values()] for row in rows]
    return {"resultSets": [{"headers": list(feed.fields), "rowSet": row_set}]}


def make_nested_payload(rows: list[dict], game_id: str = GAME) -> dict:
    """Build a nested box-score response payload from staging rows."""

    def make_player(row: dict) -> dict:
        statistics = {
            field: row[column]
            for field, column in STATISTICS_FIELDS.items()
            if column in row
        }
        player_fields = {
            field: row[column]
            for field, column in PLAYER_FIELDS.items()
            if column in row
        }
        return player_fields | {"statistics": statistics}

    def make_team(team_id: int, tricode: str) -> dict:
        players = [make_player(row) for row in rows if row["team_id"] == team_id]
        return {
            "teamId": team_id,
            "teamTricode": tricode,
            "players": players,
            "statistics": {"points": 104},
        }

    teams = {"homeTeam": make_team(HOME, "HOM"), "awayTeam": make_team(AWAY, "AWY")}
    return {"boxScoreTraditional": {"gameId": game_id, **teams}}


def response(
    fetch_id: int, body: dict | str | None, hour: float = 0, **request_params
) -> dict:
    """Build a landing row fetched ``hour`` hours after MORNING."""
    text = json.dumps(body, default=str) if isinstance(body, dict) else body
    return {
        "fetch_id": fetch_id,
        "fetched_at": MORNING + timedelta(hours=hour),
        "body": text,
        **request_params,
    }


def game_list(
    fetch_id: int, rows: list[dict], hour: float = 0, **request_params
) -> dict:
    return response(
        fetch_id,
        make_tabular_payload(GAME_LISTS, rows),
        hour,
        **request_params or {"season": SEASON},
    )


def box_score(
    fetch_id: int, rows: list[dict], game_id: str = GAME, hour: float = 0
) -> dict:
    return response(fetch_id, make_nested_payload(rows, game_id), hour, game_id=game_id)


def standings(
    fetch_id: int, rows: list[dict], season: str = SEASON, hour: float = 0
) -> dict:
    return response(
        fetch_id, make_tabular_payload(STANDINGS, rows), hour, season=season
    )


def roster(
    fetch_id: int,
    team_id: int,
    player_ids: list[int],
    season: str = SEASON,
    **overrides,
) -> dict:
    rows = [
        {"player_id": player_id, "team_id": team_id, **overrides}
        for player_id in player_ids
    ]
    return response(
        fetch_id, make_tabular_payload(ROSTERS, rows), team_id=team_id, season=season
    )
