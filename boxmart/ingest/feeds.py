"""Definitions of the four feeds and their mappings from source fields to staging columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from boxmart import schemas
from boxmart.schemas import Table


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed whose responses land in ``landing`` and are loaded into ``target`` using the ``fields`` mapping.

    Target key columns with no mapped source field, such as a roster's season, come from the request parameters.
    """

    name: str
    landing: Table
    target: Table
    fields: Mapping[str, str]

    @property
    def request(self) -> list[str]:
        """The landing columns that hold the request parameters."""
        return [
            column
            for column in self.landing.values
            if column not in ("fetched_at", "body")
        ]

    @property
    def record_key(self) -> list[str]:
        """The key columns that uniquely identify a record within a response."""
        return [column for column in self.target.key if column in self.fields.values()]

    @property
    def stored(self) -> Table:
        """The target table with the provenance columns added during a load."""
        return self.target.plus(schemas.PROVENANCE_DDL)


# Box-score field mappings, grouped by parent JSON object.
GAME_FIELDS = {"gameId": "game_id"}
TEAM_FIELDS = {"teamId": "team_id", "teamTricode": "team_tricode"}
PLAYER_FIELDS = {
    "personId": "player_id",
    "firstName": "first_name",
    "familyName": "family_name",
    "position": "position",
    "comment": "comment",
}
STATISTICS_FIELDS = {
    "minutes": "minutes",
    "fieldGoalsMade": "fgm",
    "fieldGoalsAttempted": "fga",
    "threePointersMade": "fg3m",
    "threePointersAttempted": "fg3a",
    "freeThrowsMade": "ftm",
    "freeThrowsAttempted": "fta",
    "reboundsOffensive": "oreb",
    "reboundsDefensive": "dreb",
    "reboundsTotal": "reb",
    "assists": "ast",
    "steals": "stl",
    "blocks": "blk",
    "turnovers": "turnovers",
    "foulsPersonal": "pf",
    "points": "pts",
    "plusMinusPoints": "plus_minus",
}

GAME_LISTS = Feed(
    "game_list",
    schemas.GAME_LIST_PAYLOADS,
    schemas.STG_GAMES,
    {
        column.upper(): column
        for column in schemas.STG_GAMES.columns
        if column != "ingested_at"
    },
)
BOX_SCORES = Feed(
    "box_score",
    schemas.BOX_SCORE_PAYLOADS,
    schemas.STG_PLAYER_BOX,
    GAME_FIELDS | TEAM_FIELDS | PLAYER_FIELDS | STATISTICS_FIELDS,
)
STANDINGS = Feed(
    "standings",
    schemas.STANDINGS_PAYLOADS,
    schemas.STG_TEAMS,
    {
        "TeamID": "team_id",
        "TeamCity": "team_city",
        "TeamName": "team_name",
        "Conference": "conference",
        "Division": "division",
    },
)
ROSTERS = Feed(
    "roster",
    schemas.ROSTER_PAYLOADS,
    schemas.STG_PLAYERS,
    {
        "PLAYER_ID": "player_id",
        "TeamID": "team_id",
        "PLAYER": "player_name",
        "POSITION": "position",
        "NUM": "jersey_num",
        "HEIGHT": "height",
        "WEIGHT": "weight",
        "AGE": "age",
    },
)
FEEDS = (GAME_LISTS, BOX_SCORES, STANDINGS, ROSTERS)
