"""Track the latest appearance of each team and player so that a refresh can avoid a full history scan.

An appearance ("sighting" in table names) is one team or player in one game, with the dimension attributes taken
from that game.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from boxmart.operators.joins import (
    lookup_join,
    semi_join,
    bloom_semi_join,
    split_by_bloom_filter,
    hint_shuffle_hash,
)
from boxmart.operators.ranks import latest_per_key
from boxmart.schemas import (
    DIM_PLAYERS,
    DIM_TEAMS,
    STG_GAMES,
    STG_PLAYER_BOX,
    STG_PLAYERS,
    STG_TEAMS,
    Table,
)
from boxmart.sources.scratch import materialise, materialise_with_metrics
from boxmart.sources.store import Store
from boxmart.warehouse import dimensions


@dataclass(frozen=True)
class DimensionSpec:
    """Defines how a dimension is derived from staging.

    ``among`` extracts appearances from ``sources``, including at least the latest per key, which ``table`` stores.
    ``dimension`` enriches those with attributes from the staging table ``details``.
    """

    table: Table
    sources: tuple[Table, ...]
    among: Callable[..., DataFrame]
    details: Table
    dimension: Callable[[DataFrame, DataFrame], DataFrame]

    def searched(self, staging: Store) -> DataFrame:
        """Scan all of staging and materialise the latest appearance per key."""
        return materialise(self._latest(self._history(staging)), self.table.name)

    def advanced(
        self,
        previous_df: DataFrame,
        staging: Store,
        games: DataFrame,
        partitions: list[str],
    ) -> DataFrame:
        """Update ``previous_df``, an earlier result of ``searched``, with newly loaded ``games`` in ``partitions``.

        Only those games are read, unless a correction removed or backdated a key's latest appearance and no loaded
        game supersedes it. In that case, history is scanned for just the affected keys.
        """
        recent_df = self.among(
            *(
                bloom_semi_join(staging.read(source, partitions), games)
                for source in self.sources
            )
        )
        loaded_games = hint_shuffle_hash(games.withColumn("stands", lit(False)))
        flagged_df = lookup_join(previous_df, loaded_games, "game_id").fillna(
            True, ["stands"]
        )
        candidates_df = flagged_df.unionByName(
            recent_df.withColumn("stands", lit(True))
        )
        latest_df, metrics = materialise_with_metrics(
            self._latest(candidates_df, "stands"),
            self.table.name,
            withdrawn=count_if(~col("stands")),
        )
        valid_df = latest_df.filter("stands").drop("stands")
        if not metrics["withdrawn"]:
            return valid_df
        fallback_df = semi_join(
            self._history(staging),
            latest_df.filter("NOT stands").select(*self.table.key),
        )
        return materialise(
            valid_df.unionByName(self._latest(fallback_df)), self.table.name
        )

    def _history(self, staging: Store) -> DataFrame:
        return self.among(*map(staging.read, self.sources))

    def _latest(self, appearances: DataFrame, *tie_breakers: str) -> DataFrame:
        return latest_per_key(
            appearances, self.table.key, [*dimensions.GAME_ORDER, *tie_breakers]
        )


def _last_appearances(lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Return a small superset of the players' latest appearances, ranking without names to reduce shuffle size."""
    appearances = dimensions.appearances(
        lines.select("game_id", "player_id", "team_id"), sides
    ).drop("team_id")
    latest_games = latest_per_key(
        appearances, ["player_id"], dimensions.GAME_ORDER
    ).select("game_id", "player_id")
    candidates_df, _ = split_by_bloom_filter(
        lines, materialise(latest_games, "last-games")
    )
    return dimensions.player_sightings(candidates_df, sides)


DIMENSION_SPECS = {
    DIM_TEAMS: DimensionSpec(
        Table(
            "team_sightings",
            "team_id bigint, game_date date, game_id string, full_name string, abbreviation string",
            key=("team_id",),
        ),
        sources=(STG_GAMES,),
        among=dimensions.team_sightings,
        details=STG_TEAMS,
        dimension=dimensions.placed_teams,
    ),
    DIM_PLAYERS: DimensionSpec(
        Table(
            "player_sightings",
            "player_id bigint, game_date date, game_id string, team_id bigint, first_name string, family_name string",
            key=("player_id",),
        ),
        sources=(STG_PLAYER_BOX, STG_GAMES),
        among=_last_appearances,
        details=STG_PLAYERS,
        dimension=dimensions.positioned_players,
    ),
}
