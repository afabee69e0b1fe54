"""Write the star schema, either as a full rebuild or as an incremental refresh that upserts and never deletes.

Both jobs publish all their tables in one commit, so readers never see facts without their dimensions. The commit
also records the staging version each table reflects, which the next refresh uses as its watermark.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from boxmart.operators.changes import differences, upsert_rows
from boxmart.operators.joins import (
    semi_join,
    bloom_semi_join,
    split_by_bloom_filter,
    union_by_name,
    hint_shuffle_hash,
    anti_join,
)
from boxmart.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    PLAYER_FACTS,
    PROVENANCE_DDL,
    STAR_TABLES,
    STG_GAMES,
    STG_PLAYER_BOX,
    TEAM_FACTS,
    Table,
)
from boxmart.session import run_concurrently
from boxmart.sources.folder import TableSource
from boxmart.sources.scratch import materialise_with_metrics
from boxmart.sources.store import Append, Change, Merge, Replace, Store
from boxmart.warehouse import dimensions, facts
from boxmart.warehouse.sightings import DIMENSION_SPECS, DimensionSpec
from boxmart.warehouse.star import DerivedStarSchema

# Games that have had a warehouse row no longer derivable from staging. Every refresh compares them again.
RETAINED_GAMES = Table("retained_games", "game_id string", key=("game_id",))


@dataclass(frozen=True)
class RefreshResult:
    """The diff of one table against staging: the rows from ``changes.differences`` and their counts by state.

    For a team or player dimension, ``sightings`` holds the latest appearances if the stored ones are stale.
    """

    table: Table
    rows: DataFrame
    inserted: int
    updated: int
    retained: int
    sightings: DataFrame | None = None

    @property
    def fresh(self) -> DataFrame:
        """The inserted and updated rows to write."""
        return self.rows.filter("row_state <> 'retained'").drop("row_state")

    def as_change(self) -> Change:
        if not self.updated:
            return Append(self.table, self.fresh)
        updated_keys = self.rows.filter("row_state = 'updated'").select(*self.table.key)
        return Merge(self.table, self.fresh, updated_keys, search=False)


def build(
    staging: Store, warehouse: Store, tables: Sequence[Table] = STAR_TABLES
) -> None:
    """Rebuild the warehouse tables from staging, overwriting their contents."""
    star = DerivedStarSchema(staging)

    def derive_table(table: Table) -> DataFrame:
        if table is DIM_PLAYERS:
            spec = DIMENSION_SPECS[table]
            return spec.dimension(spec.searched(staging), staging.read(spec.details))
        # Player facts are too large to shuffle again. Each file is sorted by date, so readers skip pages instead.
        return (
            star.read(table)
            if table is PLAYER_FACTS
            else _cluster_by_date(star.read(table))
        )

    warehouse.commit(
        *(Replace(table, derive_table(table)) for table in tables),
        marks=_version_markers(staging, tables),
    )


def _cluster_by_date(df: DataFrame) -> DataFrame:
    """Cluster rows by ``game_date``, if present, so that a date filter skips most files.

    Range partitioning would also work, but Spark would compute the rows twice to sample the range bounds.
    """
    return df.hint("rebalance", "game_date") if "game_date" in df.columns else df


def refresh(
    staging: Store,
    warehouse: Store,
    tables: Sequence[Table] = STAR_TABLES,
    full: bool = False,
) -> list[RefreshResult]:
    """Upsert new and changed rows from staging into ``tables``, which must include the game dimension.

    A game's rows depend only on that game, so only games loaded since the last build or refresh are derived and
    compared, unless ``full`` is set. Teams and players are updated from their latest appearances, which the first
    refresh finds with a full history scan. Rows no longer derivable from staging are retained: a game whose matchup
    became unparseable stays in the game dimension and keeps receiving facts. Incremental and full refreshes report
    the same counts.
    """
    backlog = _Backlog(
        staging,
        warehouse,
        since=None if full else _get_synced_version(staging, warehouse, tables),
    )

    def compare_tables(
        compare: Callable[[Table], RefreshResult], *candidates: Table
    ) -> list[RefreshResult]:
        return run_concurrently(
            warehouse.spark,
            [partial(compare, table) for table in candidates if table in tables],
        )

    def compare_games_and_facts() -> list[RefreshResult]:
        games_result = backlog.of_games()
        return [
            games_result,
            *compare_tables(
                partial(backlog.of_facts, changed_games=games_result.fresh),
                PLAYER_FACTS,
                TEAM_FACTS,
            ),
        ]

    compare_dimensions = partial(
        compare_tables, backlog.of_dimension, DIM_TEAMS, DIM_PLAYERS
    )
    (games_result, *fact_results), dimension_results = run_concurrently(
        warehouse.spark, [compare_games_and_facts, compare_dimensions]
    )
    results = [games_result, *dimension_results, *fact_results]
    changes = [
        result.as_change() for result in results if result.inserted or result.updated
    ]
    if diffs_with_retained := [
        result.rows
        for result in results
        if result.retained and "game_id" in result.table.key
    ]:
        retained_ids = union_by_name(
            df.filter("row_state = 'retained'").select("game_id")
            for df in diffs_with_retained
        ).distinct()
        changes.append(
            Append(
                RETAINED_GAMES, anti_join(retained_ids, warehouse.read(RETAINED_GAMES))
            )
        )
    appearances = {
        DIMENSION_SPECS[result.table].table: result.sightings
        for result in results
        if result.sightings is not None
    }
    changes += [Replace(table, df) for table, df in appearances.items()]
    warehouse.commit(*changes, marks=_version_markers(staging, [*tables, *appearances]))
    return results


@dataclass(frozen=True)
class _Backlog:
    """Diffs the warehouse against staging for games loaded after version ``since``, or all games if it is None."""

    staging: Store
    warehouse: Store
    since: int | None

    def of_games(self) -> RefreshResult:
        return _compare_table(
            DIM_GAMES,
            self._relisted(self.warehouse, DIM_GAMES),
            dimensions.games(self._sides),
        )

    def of_dimension(self, table: Table) -> RefreshResult:
        spec = DIMENSION_SPECS[table]
        updated_appearances = self._newer(spec)
        appearances = (
            self.warehouse.read(spec.table)
            if updated_appearances is None
            else updated_appearances
        )
        dimension_df = spec.dimension(appearances, self.staging.read(spec.details))
        return replace(
            _compare_table(table, self.warehouse.read(table), dimension_df),
            sightings=updated_appearances,
        )

    def of_facts(self, table: Table, changed_games: DataFrame) -> RefreshResult:
        games = upsert_rows(
            self.warehouse.read(DIM_GAMES), changed_games, DIM_GAMES.key
        )
        if table is TEAM_FACTS:
            return _compare_table(
                table,
                self._relisted(self.warehouse, table),
                facts.team_games(self._sides, games),
            )
        stored_facts = self.warehouse.read(table)
        box_scores = self.staging.read(STG_PLAYER_BOX)
        if self.since is not None:
            # A catch-up reloads a season's game list, but player facts change only with their box score or game.
            affected_ids = self._games_to_compare(STG_PLAYER_BOX).union(
                changed_games.select("game_id")
            )
            games, partitions = _with_partitions(
                semi_join(games, hint_shuffle_hash(affected_ids))
            )
            stored_facts = bloom_semi_join(
                self.warehouse.read(table, partitions), games.select("game_id")
            )
            box_scores, _ = split_by_bloom_filter(
                self.staging.read(STG_PLAYER_BOX, partitions), games.select("game_id")
            )
        return _compare_table(
            table, stored_facts, facts.player_games(box_scores, games)
        )

    def _newer(self, spec: DimensionSpec) -> DataFrame | None:
        """Return the latest appearances, or None if their source tables are unchanged since they were stored."""
        since = _get_synced_version(self.staging, self.warehouse, [spec.table])
        if since is None or self.since is None:
            return spec.searched(self.staging)
        changed_sources = [
            source for source in spec.sources if self.staging.changed_in(source) > since
        ]
        if not changed_sources:
            return None
        games, partitions = _with_partitions(
            union_by_name(
                self._loaded_games(source, since) for source in changed_sources
            ).distinct()
        )
        return spec.advanced(
            self.warehouse.read(spec.table), self.staging, games, partitions
        )

    @cached_property
    def _sides(self) -> DataFrame:
        return self._relisted(self.staging, STG_GAMES)

    @cached_property
    def _relisted_games(self) -> tuple[DataFrame, list[str]]:
        return _with_partitions(self._games_to_compare(STG_GAMES))

    def _relisted(self, store: Store, table: Table) -> DataFrame:
        if self.since is None:
            return store.read(table)
        games, partitions = self._relisted_games
        return bloom_semi_join(store.read(table, partitions), games)

    def _games_to_compare(self, table: Table) -> DataFrame:
        return (
            self._loaded_games(table, self.since)
            .union(self.warehouse.read(RETAINED_GAMES))
            .distinct()
        )

    def _loaded_games(self, table: Table, since: int) -> DataFrame:
        return (
            self.staging.read(table.plus(PROVENANCE_DDL))
            .filter(col("loaded_in") > since)
            .select("game_id")
        )


def _with_partitions(games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialise the games and return them with the storage partitions that contain their rows."""
    df, metrics = materialise_with_metrics(
        games, "compared-games", parts=collect_set(expr(DIM_GAMES.partition))
    )
    return df, metrics["parts"]


def _compare_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> RefreshResult:
    count_exprs = {
        state: count_if(col("row_state") == state)
        for state in ("inserted", "updated", "retained")
    }
    diff_df, counts = materialise_with_metrics(
        differences(old_df, new_df, table), f"{table.name}-changes", **count_exprs
    )
    return RefreshResult(table, diff_df, **counts)


def _version_markers(staging: Store, tables: Sequence[Table]) -> dict[str, int]:
    return {f"{table.name} from {staging.root}": staging.version for table in tables}


def _get_synced_version(
    staging: Store, warehouse: Store, tables: Sequence[Table]
) -> int | None:
    """Return the staging version that all the tables are synced to, or None if there is no such version."""
    version, *other_versions = {
        warehouse.marks.get(marker) for marker in _version_markers(staging, tables)
    }
    return (
        None
        if other_versions or version is None or version > staging.version
        else version
    )


def refresh_counts(
    warehouse: TableSource, results: Sequence[RefreshResult]
) -> DataFrame:
    """Count the inserted, updated, unchanged and retained keys of each refreshed table."""
    return union_by_name(
        warehouse.read(result.table).select(
            lit(result.table.name).alias("table_name"),
            lit(result.inserted).cast("bigint").alias("inserted"),
            lit(result.updated).cast("bigint").alias("updated"),
            (count("*") - (result.inserted + result.updated + result.retained)).alias(
                "unchanged"
            ),
            lit(result.retained).cast("bigint").alias("retained"),
            count("*").alias("row_count"),
        )
        for result in results
    )


def with_row_state(warehouse: TableSource, result: RefreshResult) -> DataFrame:
    """Return a refreshed table with each row marked 'inserted', 'updated', 'unchanged' or 'retained'."""
    key_columns = list(result.table.key)
    candidates_df, unchanged_df = split_by_bloom_filter(
        warehouse.read(result.table), result.rows.select(key_columns[0])
    )
    joined_df = candidates_df.join(
        hint_shuffle_hash(result.rows.select(*key_columns, "row_state")),
        key_columns,
        "left",
    )
    return union_by_name([joined_df, unchanged_df]).fillna("unchanged", ["row_state"])


def summarise_tables(
    source: TableSource, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return each table's row count and, where applicable, distinct game, team and player counts and total points."""
    metrics = {
        "games": (count_distinct, "game_id"),
        "teams": (count_distinct, "team_id"),
        "players": (count_distinct, "player_id"),
        "total_pts": (F.sum, "pts"),
    }
    null_metric = lit(None).cast("bigint")
    return union_by_name(
        source.read(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            *(
                (aggregate(column) if column in table.columns else null_metric).alias(
                    name
                )
                for name, (aggregate, column) in metrics.items()
            ),
        )
        for table in tables
    )
