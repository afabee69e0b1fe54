"""Streaming jobs that update the fact tables and team form as staged rows arrive.

A game's facts depend only on that game's rows. Input rows are therefore stored as they arrive, and each micro-batch
recomputes the affected games with the same logic as the batch build. Rows are deduplicated by key, keeping the one
from the latest load, with ingested_at as the tiebreaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, min_by, when

from boxmart.functions.metrics import mean
from boxmart.marts.form import FORM_GAMES
from boxmart.marts.teams import FORM_METRICS, GAME_ORDER, LOG_KEY
from boxmart.operators.joins import semi_join, union_by_name, anti_join
from boxmart.operators.ranks import top_n_per_key, latest_per_key
from boxmart.schemas import (
    LINE_COUNTS,
    PLAYER_FACTS,
    STG_GAMES,
    STG_PLAYER_BOX,
    TEAM_FACTS,
    Table,
)
from boxmart.sources.folder import StreamSource
from boxmart.sources.store import Append, Change, Merge, Store
from boxmart.streaming.runner import MaterialiseFn, StreamJob
from boxmart.warehouse import dimensions, facts

_SIDES = STG_GAMES.plus("loaded_in bigint")
_LINES = STG_PLAYER_BOX.only(
    "team_id", "minutes", *LINE_COUNTS, "plus_minus", "ingested_at"
).plus("loaded_in bigint")

# Append-only history of the input rows, including duplicates.
ARRIVED_SIDES = Table("arrived_sides", _SIDES.ddl, _SIDES.key)
ARRIVED_LINES = Table("arrived_lines", _LINES.ddl, _LINES.key)
RECENT_GAMES = Table(
    "recent_games",
    TEAM_FACTS.only("season_type", "game_date", *FORM_METRICS.values()).ddl,
    key=(*LOG_KEY, "game_id", "opponent_id"),
    partitioned_by="season_type",
)
TEAM_FORM = Table(
    "team_form",
    "team_id bigint, season_type string, games bigint, wins bigint, win_pct double, last_game_id string, "
    "last_date date, roll_net double, roll_off double, roll_def double, roll_pace double",
    key=LOG_KEY,
)


def _current(
    store: Store, table: Table, batch_df: DataFrame, game_ids: DataFrame
) -> DataFrame:
    """Return the latest row per key for the given games, across the micro-batch and the stored history."""
    return latest_per_key(
        batch_df.unionByName(store.find(table, game_ids)),
        table.key,
        ["loaded_in", "ingested_at"],
    )


def team_facts(staging: StreamSource, store: Store) -> StreamJob:
    """Build the job that updates the team facts. A team row produces no fact until its opponent's row arrives."""

    def process_batch(sides: DataFrame, _: MaterialiseFn) -> list[Change]:
        game_ids = sides.select("game_id").distinct()
        facts_df = facts.team_games(_current(store, ARRIVED_SIDES, sides, game_ids))
        return [Append(ARRIVED_SIDES, sides), Merge(TEAM_FACTS, facts_df, game_ids)]

    return StreamJob("team_facts", staging.stream(_SIDES), store, process_batch)


def player_facts(staging: StreamSource, store: Store) -> StreamJob:
    """Build the job that updates the player facts. A game's player and team rows may arrive in either order."""

    def process_batch(batch_df: DataFrame, materialise: MaterialiseFn) -> list[Change]:
        sides = ARRIVED_SIDES.conform(batch_df.filter("player_id IS NULL"))
        stat_lines = ARRIVED_LINES.conform(batch_df.filter("player_id IS NOT NULL"))
        game_ids = materialise(batch_df.select("game_id").distinct())
        games = dimensions.games(_current(store, ARRIVED_SIDES, sides, game_ids))
        facts_df = facts.player_games(
            _current(store, ARRIVED_LINES, stat_lines, game_ids), games
        )
        return [
            Append(ARRIVED_SIDES, sides),
            Append(ARRIVED_LINES, stat_lines),
            Merge(PLAYER_FACTS, facts_df, game_ids),
        ]

    return StreamJob(
        "player_facts",
        union_by_name([staging.stream(_SIDES), staging.stream(_LINES)]),
        store,
        process_batch,
    )


def team_form(
    staging: StreamSource, store: Store, window: int = FORM_GAMES
) -> StreamJob:
    """Like ``team_facts``, but also update each team's win-loss record and form over the last ``window`` games."""

    def process_batch(sides: DataFrame, materialise: MaterialiseFn) -> list[Change]:
        game_ids = sides.select("game_id").distinct()
        facts_df = materialise(
            TEAM_FACTS.conform(
                facts.team_games(_current(store, ARRIVED_SIDES, sides, game_ids))
            )
        )
        form_changes = _compute_form_changes(
            store, facts_df, game_ids, window, materialise
        )
        return [
            Append(ARRIVED_SIDES, sides),
            Merge(TEAM_FACTS, facts_df, game_ids),
            *form_changes,
        ]

    return StreamJob("team_form", staging.stream(_SIDES), store, process_batch)


def _compute_form_changes(
    store: Store,
    batch_facts: DataFrame,
    game_ids: DataFrame,
    window: int,
    materialise: MaterialiseFn,
) -> list[Change]:
    """Update win-loss records and recent games incrementally, fully recomputing any game log with a revised game."""
    stored_facts = store.read(TEAM_FACTS)
    revised_keys = materialise(
        store.find(TEAM_FACTS, game_ids).select(*LOG_KEY).distinct()
    )
    incremental_keys = anti_join(batch_facts.select(*LOG_KEY).distinct(), revised_keys)
    input_facts = batch_facts.unionByName(
        anti_join(semi_join(stored_facts, revised_keys), game_ids)
    )

    game_results = input_facts.select(
        *LOG_KEY, lit(1).alias("games"), expr("int(won IS TRUE)").alias("wins")
    )
    win_totals = (
        union_by_name(
            [game_results, semi_join(store.read(TEAM_FORM), incremental_keys)]
        )
        .groupBy(*LOG_KEY)
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .withColumn("win_pct", expr("100 * wins / games"))
    )
    candidates = RECENT_GAMES.conform(input_facts).unionByName(
        semi_join(store.read(RECENT_GAMES), incremental_keys)
    )
    recent_games = materialise(
        top_n_per_key(
            candidates, LOG_KEY, [desc(column) for column in GAME_ORDER], window
        )
    )
    form_df = win_totals.join(
        recent_games.groupBy(*LOG_KEY).agg(*_form_columns(window)), list(LOG_KEY)
    )

    affected_keys = incremental_keys.unionByName(revised_keys)
    return [
        Merge(RECENT_GAMES, recent_games, affected_keys),
        Merge(TEAM_FORM, form_df, affected_keys),
    ]


def _form_columns(window: int) -> list[Column]:
    is_full_window = count("*") == window
    return [
        min_by("game_id", "place").alias("last_game_id"),
        F.max("game_date").alias("last_date"),
        *(
            when(is_full_window, mean(column)).alias(name)
            for name, column in FORM_METRICS.items()
        ),
    ]
