"""A common read interface for the star schema, whether stored or derived from staging on the fly."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from boxmart.operators.joins import lookup_join
from boxmart.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    PLAYER_FACTS,
    STAR_TABLES,
    STG_GAMES,
    STG_PLAYER_BOX,
    STG_PLAYERS,
    STG_TEAMS,
    TEAM_FACTS,
    Table,
)
from boxmart.session import run_concurrently
from boxmart.sources.folder import Folder, TableSource
from boxmart.sources.scratch import materialise
from boxmart.warehouse import dimensions, facts

_STAR_TABLES_BY_NAME = {table.name: table for table in STAR_TABLES}


class StarSchema(ABC):
    """Provides the five warehouse tables and the facts joined to the game dimension."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read one of the five warehouse tables."""

    @abstractmethod
    def player_games(self, games: DataFrame | None = None) -> DataFrame:
        """Return the player facts inner-joined to ``games``, which defaults to the game dimension."""

    @abstractmethod
    def team_games(self) -> DataFrame:
        """Return the team facts joined to the game dimension."""

    @abstractmethod
    def census(self, table: Table, column: str) -> DataFrame:
        """Select an id column from a fact table or its staging source. This plain scan is enough to detect key skew."""

    def home_games(self) -> DataFrame:
        """Return one row of ``team_games`` per game, from the home team's perspective."""
        return self.team_games().filter(
            "team_id = home_team_id AND opponent_id = away_team_id"
        )


class StoredStar(StarSchema):
    """The star schema as written by a build or refresh."""

    def __init__(self, warehouse: TableSource):
        self._warehouse = warehouse

    def read(self, table: Table) -> DataFrame:
        return self._warehouse.read(table)

    def player_games(self, games: DataFrame | None = None) -> DataFrame:
        return self._with_games(
            PLAYER_FACTS, self.read(DIM_GAMES) if games is None else games
        )

    def team_games(self) -> DataFrame:
        return self._with_games(TEAM_FACTS, self.read(DIM_GAMES))

    def census(self, table: Table, column: str) -> DataFrame:
        return self.read(table).select(column)

    def _with_games(self, table: Table, games: DataFrame) -> DataFrame:
        return lookup_join(
            self.read(table), games.drop("game_date", "season_type"), "game_id", "inner"
        )


class DerivedStarSchema(StarSchema):
    """The star schema a build would write, derived lazily from staging. Spark prunes unused columns."""

    def __init__(self, staging: TableSource):
        self._staging = staging

    def read(self, table: Table) -> DataFrame:
        if table is DIM_GAMES:
            return self._games
        if table is DIM_TEAMS:
            return dimensions.teams(self._sides, self._staging.read(STG_TEAMS))
        if table is DIM_PLAYERS:
            return dimensions.players(
                self._lines, self._sides, self._staging.read(STG_PLAYERS)
            )
        get_joined_facts = {
            PLAYER_FACTS: self.player_games,
            TEAM_FACTS: self.team_games,
        }[table]
        return get_joined_facts().selectExpr(*table.columns)

    def player_games(self, games: DataFrame | None = None) -> DataFrame:
        return facts.player_games(self._lines, self._games if games is None else games)

    def team_games(self) -> DataFrame:
        return self._team_games

    def census(self, table: Table, column: str) -> DataFrame:
        return (self._lines if table is PLAYER_FACTS else self._sides).select(column)

    @cached_property
    def _sides(self) -> DataFrame:
        return self._staging.read(STG_GAMES)

    @cached_property
    def _lines(self) -> DataFrame:
        return self._staging.read(STG_PLAYER_BOX)

    @cached_property
    def _games(self) -> DataFrame:
        return dimensions.games(self._sides)

    @cached_property
    def _team_games(self) -> DataFrame:
        return facts.team_games(self._sides)


class _MaterialisedStarSchema:
    """A table source that materialises the given DataFrames and reads all other tables from the wrapped schema."""

    def __init__(
        self, spark: SparkSession, star: StarSchema, wanted: Mapping[str, DataFrame]
    ):
        materialised_dfs = run_concurrently(
            spark, [partial(materialise, df, name) for name, df in wanted.items()]
        )
        self._star = star
        self._saved = dict(zip(wanted, materialised_dfs))

    def read(self, table: Table) -> DataFrame:
        return (
            self._saved[table.name]
            if table.name in self._saved
            else self._star.read(table)
        )


def with_materialised_tables(
    spark: SparkSession, star: StarSchema, tables: Mapping[str, DataFrame]
) -> StarSchema:
    """Return the star schema with the named tables overridden by the given DataFrames, each materialised once."""
    return StoredStar(_MaterialisedStarSchema(spark, star, tables))


def derive_star_schema(
    spark: SparkSession, data_dir: str, reused: Sequence[Table] = ()
) -> StarSchema:
    """Derive the star schema from the staging tables in a folder.

    Pass tables that a job reads several times as ``reused``, projected with ``only`` to the columns it needs.
    These are materialised to avoid recomputation.
    """
    star = DerivedStarSchema(Folder(spark, data_dir))
    reused_dfs = {
        table.name: star.read(_STAR_TABLES_BY_NAME[table.name]).select(table.columns)
        for table in reused
    }
    return with_materialised_tables(spark, star, reused_dfs) if reused_dfs else star
