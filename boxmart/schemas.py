"""Schema definitions for the landing, staging and warehouse tables.

Parquet does not enforce key or not-null constraints, so they are declared here and validated by
``boxmart.quality.constraints``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

_SEASON_DIGITS = (
    "if(substr(game_id, 4, 2) RLIKE '[0-9]{2}', substr(game_id, 4, 2), 'other')"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    ``key`` is the upsert key, and ``grain`` is the subset of it that is already unique in valid data.
    ``required`` lists the non-key columns that must not be null, and ``foreign_keys`` maps a column to the
    dimension it references. ``partitioned_by`` is a low-cardinality SQL expression over the key columns.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    grain: tuple[str, ...] = ()
    partitioned_by: str | None = None

    @property
    def partition(self) -> str:
        """The partition expression. Tables keyed by game default to the season encoded in ``game_id``."""
        return self.partitioned_by or (
            _SEASON_DIGITS if "game_id" in self.key else "'all'"
        )

    @property
    def sort_order(self) -> tuple[str, ...]:
        """The columns to sort by on write, so that Parquet statistics allow data skipping by date or key."""
        return (
            ("game_date", *self.key)
            if "game_id" in self.key and "game_date" in self.values
            else self.key
        )

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.grain or self.key

    @property
    def never_null(self) -> tuple[str, ...]:
        return self.key + self.required

    def plus(self, ddl: str) -> Table:
        """Return a copy of this table definition with the columns in ``ddl`` appended."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def only(self, *columns: str) -> Table:
        """Return a copy of this table definition with only the key and the given non-key columns."""
        types = self.types
        return replace(
            self,
            ddl=", ".join(
                f"{column} {types[column]}" for column in (*self.key, *columns)
            ),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


def _int_columns_ddl(*columns: str) -> str:
    return ", ".join(f"{column} int" for column in columns)


SHOT_COUNTS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")
TEAM_COUNTS = (
    "min",
    "pts",
    *SHOT_COUNTS,
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
)
LINE_COUNTS = (
    *SHOT_COUNTS,
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
)
FACT_COUNTS = (
    "reb",
    "oreb",
    "dreb",
    "ast",
    "stl",
    "blk",
    *SHOT_COUNTS,
    "turnovers",
    "pf",
)

# Landing: one source response per row. Duplicate deliveries of a response share a fetch_id.

GAME_LIST_PAYLOADS = Table(
    "game_list_payloads",
    "fetch_id bigint, season string, game_date date, fetched_at timestamp, body string",
    key=("fetch_id",),
)
BOX_SCORE_PAYLOADS = Table(
    "box_score_payloads",
    "fetch_id bigint, game_id string, fetched_at timestamp, body string",
    key=("fetch_id",),
)
STANDINGS_PAYLOADS = Table(
    "standings_payloads",
    "fetch_id bigint, season string, fetched_at timestamp, body string",
    key=("fetch_id",),
)
ROSTER_PAYLOADS = Table(
    "roster_payloads",
    "fetch_id bigint, team_id bigint, season string, fetched_at timestamp, body string",
    key=("fetch_id",),
)

# Staging: typed source records identified by their natural keys, with no joins or derived metrics.

STG_GAMES = Table(
    "stg_games",
    "game_id string, team_id bigint, season_id string, game_date date, team_abbreviation string, "
    f"team_name string, matchup string, wl string, {_int_columns_ddl(*TEAM_COUNTS)}, plus_minus double, "
    "ingested_at timestamp",
    key=("game_id", "team_id"),
    required=(
        "season_id",
        "game_date",
        "team_abbreviation",
        "team_name",
        "matchup",
        "ingested_at",
    ),
)
STG_PLAYER_BOX = Table(
    "stg_player_box",
    "game_id string, player_id bigint, team_id bigint, team_tricode string, first_name string, "
    f"family_name string, position string, comment string, minutes string, {_int_columns_ddl(*LINE_COUNTS)}, "
    "plus_minus double, ingested_at timestamp",
    key=("game_id", "player_id"),
    required=("team_id", "team_tricode", *LINE_COUNTS, "ingested_at"),
)
STG_TEAMS = Table(
    "stg_teams",
    "team_id bigint, season string, team_city string, team_name string, conference string, "
    "division string, ingested_at timestamp",
    key=("team_id", "season"),
    required=("ingested_at",),
)
STG_PLAYERS = Table(
    "stg_players",
    "player_id bigint, team_id bigint, season string, player_name string, position string, "
    "jersey_num string, height string, weight string, age double, ingested_at timestamp",
    key=("player_id", "team_id", "season"),
    required=("ingested_at",),
)
STAGING_TABLES = (STG_GAMES, STG_PLAYER_BOX, STG_TEAMS, STG_PLAYERS)

# Provenance columns added to each staged row on load: its source response and the store version it was loaded in.
PROVENANCE_DDL = "fetch_id bigint, loaded_in bigint"

QUARANTINE = Table(
    "quarantine",
    "source string, fetch_id bigint, fetched_at timestamp, request string, status string, reason string, "
    "body string",
    key=("source", "fetch_id"),
)

# Track the loaded game lists and when each request first listed a game, so that no list is parsed twice.
LOADED_LISTS = Table(
    "loaded_lists",
    "fetch_id bigint, season string, game_date date, fetched_at timestamp, status string, out_of_scope int",
    key=("fetch_id",),
)
LISTED_GAMES = Table(
    "listed_games",
    "game_id string, season string, game_date date, fetched_at timestamp",
    key=("game_id", "season", "game_date", "fetched_at"),
)

# Games and team rosters that a job requested but that have no accepted response yet.
FAILED_GAMES = Table("failed_games", "game_id string", key=("game_id",))
FAILED_ROSTERS = Table(
    "failed_rosters", "season string, team_id bigint", key=("season", "team_id")
)

# Warehouse: three dimensions and two fact tables, derived from staging alone.

DIM_TEAMS = Table(
    "dim_teams",
    "team_id bigint, team_name string, team_city string, full_name string, abbreviation string, "
    "conference string, division string",
    key=("team_id",),
    required=("team_name",),
)
DIM_GAMES = Table(
    "dim_games",
    "game_id string, game_date date, season string, season_type string, home_team_id bigint, "
    "away_team_id bigint",
    key=("game_id",),
    required=("game_date", "season", "season_type", "home_team_id", "away_team_id"),
    foreign_keys={"home_team_id": DIM_TEAMS, "away_team_id": DIM_TEAMS},
)
DIM_PLAYERS = Table(
    "dim_players",
    "player_id bigint, player_name string, position string, team_id bigint",
    key=("player_id",),
    required=("player_name",),
    foreign_keys={"team_id": DIM_TEAMS},
)
PLAYER_FACTS = Table(
    "fact_player_game_stats",
    f"game_id string, player_id bigint, team_id bigint, min double, pts int, {_int_columns_ddl(*FACT_COUNTS)}, "
    "plus_minus double, true_shooting_pct double, efg_pct double, game_date date, is_home boolean, "
    "season_type string",
    key=("game_id", "player_id"),
    required=("team_id", "pts", *FACT_COUNTS, "game_date", "is_home", "season_type"),
    foreign_keys={"game_id": DIM_GAMES, "player_id": DIM_PLAYERS, "team_id": DIM_TEAMS},
)
TEAM_FACTS = Table(
    "fact_team_game_stats",
    "game_id string, team_id bigint, opponent_id bigint, pts int, opp_pts int, won boolean, "
    f"is_home boolean, {_int_columns_ddl(*FACT_COUNTS)}, possessions double, pace double, off_rating double, "
    "def_rating double, net_rating double, true_shooting_pct double, game_date date, season_type string",
    key=("game_id", "team_id", "opponent_id"),
    required=("pts", "opp_pts", "won", "is_home", "game_date", "season_type"),
    foreign_keys={"game_id": DIM_GAMES, "team_id": DIM_TEAMS, "opponent_id": DIM_TEAMS},
    grain=("game_id", "team_id"),
)
STAR_TABLES = (DIM_TEAMS, DIM_GAMES, DIM_PLAYERS, PLAYER_FACTS, TEAM_FACTS)
