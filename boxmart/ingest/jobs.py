"""Ingestion jobs: date load, season backfill, nightly catch-up, and standings with rosters.

Each job loads a listing (game lists or standings), then the responses for the listed games or teams, and writes
both in one commit. A game or team without an accepted response does not block the others, and is tracked in a
failures table until one is loaded.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from boxmart.functions.seasons import end_of_day, season_for_date, today, yesterday
from boxmart.ingest import loads
from boxmart.ingest.feeds import BOX_SCORES, GAME_LISTS, ROSTERS, STANDINGS, Feed
from boxmart.ingest.responses import ACCEPTED_FILTER, Responses, read_landed
from boxmart.operators.joins import (
    semi_join,
    union_by_name,
    hint_shuffle_hash,
    anti_join,
)
from boxmart.schemas import (
    FAILED_GAMES,
    FAILED_ROSTERS,
    LISTED_GAMES,
    LOADED_LISTS,
    QUARANTINE,
    STG_GAMES,
    STG_PLAYER_BOX,
    STG_PLAYERS,
    STG_TEAMS,
    Table,
)
from boxmart.session import run_concurrently
from boxmart.sources.folder import TableSource
from boxmart.sources.scratch import materialise
from boxmart.sources.store import Append, Change, Merge, Store

DEFAULT_SEASONS = ("2025-26",)

_MAX_LOGGED_FAILURES = 100
_SECONDS_PER_DAY = 86_400

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The result of an ingestion job.

    ``outcomes`` has one row per listed game or team, with its ``outcome`` ('loaded', 'skipped' or 'failed') and
    ``rows_written``. ``listings`` counts the accepted game lists or standings, ``rejected_listings`` the
    rejected ones, and ``out_of_scope`` the records filtered out by the scope rule.
    """

    outcomes: DataFrame
    listings: int
    rejected_listings: int
    out_of_scope: int

    @property
    def failures(self) -> DataFrame:
        """The IDs of the games or teams that failed."""
        return self.outcomes.filter("outcome = 'failed'").drop(
            "outcome", "rows_written"
        )

    def exit_code(self) -> int:
        """Return 1 if every listing was rejected or any game or team failed, otherwise 0.

        Only the first failures are logged; the failures table in staging has the full list.
        """
        if self.rejected_listings and not self.listings:
            log.error(
                "all %d listings were rejected; the quarantine says why",
                self.rejected_listings,
            )
            return 1
        failed_df = self.failures.select(
            concat_ws(" ", *self.failures.columns).alias("name")
        )
        names = [
            row.name for row in failed_df.orderBy("name").take(_MAX_LOGGED_FAILURES)
        ]
        if names:
            table = (
                FAILED_GAMES if "game_id" in self.failures.columns else FAILED_ROSTERS
            )
            log.error(
                "%d failed: %s (staging's %s names them all)",
                failed_df.count(),
                ", ".join(names),
                table.name,
            )
        return int(bool(names))


def load_dates(
    landing: TableSource, staging: Store, dates: Sequence[date] | None = None
) -> IngestResult:
    """Load games for the given dates (default: yesterday), refreshing box scores that are already staged."""
    request_filter = col("game_date").isin(
        [yesterday()] if dates is None else list(dates)
    )
    return load_game_lists(landing, staging, request_filter, skip_staged=False)


def backfill(
    landing: TableSource, staging: Store, seasons: Sequence[str], commits: int = 1
) -> IngestResult:
    """Backfill full seasons. Games with staged player rows are skipped, so a rerun loads only the remainder.

    Games are split into ``commits`` batches, so an interruption loses at most one batch.
    """
    return load_game_lists(
        landing,
        staging,
        col("season").isin(list(seasons)),
        skip_staged=True,
        commits=commits,
    )


def catch_up(
    landing: TableSource, staging: Store, run_date: date | None = None
) -> IngestResult:
    """Load the games missing from staging for the season containing ``run_date`` (default: today).

    Pending games are found by comparing the season's game list with staging, so the next run picks up any
    missed night or failed game.
    """
    run_date = run_date or today()
    request_filter = col("season") == season_for_date(run_date)
    return load_game_lists(
        landing, staging, request_filter, skip_staged=True, fetched_by=run_date
    )


def load_game_lists(
    landing: TableSource,
    staging: Store,
    request_filter: Column,
    skip_staged: bool,
    fetched_by: date | None = None,
    commits: int = 1,
) -> IngestResult:
    """Load the game lists matching ``request_filter`` and the box scores of their games.

    Responses fetched after the UTC day ``fetched_by`` are left for a later run. Previously loaded lists are not
    parsed again, because staging stores their validation results and games.
    """
    cutoff_filter = (
        col("fetched_at") <= end_of_day(fetched_by) if fetched_by else lit(True)
    )
    loaded_lists_df, known_games_df = (
        staging.read(table).filter(request_filter & cutoff_filter)
        for table in (LOADED_LISTS, LISTED_GAMES)
    )
    new_lists_df = anti_join(
        read_landed(landing, GAME_LISTS).filter(request_filter & cutoff_filter),
        loaded_lists_df.select("fetch_id"),
    )
    game_lists = _parse_responses(new_lists_df, GAME_LISTS, staging)
    validation_df = LOADED_LISTS.conform(game_lists.rows).distinct()
    new_games_df = _find_newly_listed_games(game_lists, known_games_df)
    games_df = _flag_skipped_games(
        union_by_name([known_games_df, new_games_df]).select("game_id").distinct(),
        staging,
        skip_staged,
    )

    pending_df = games_df.filter("NOT skipped").drop("skipped")
    box_scores_df = read_landed(landing, BOX_SCORES).filter(cutoff_filter)
    batches = []
    for batch_index in range(commits):
        in_batch = pmod(F.hash("game_id"), lit(commits)) == batch_index
        batches.append(
            _parse_responses(
                semi_join(box_scores_df, pending_df.filter(in_batch)),
                BOX_SCORES,
                staging,
            )
        )
        if batch_index < commits - 1:
            staging.commit(*loads.build_upserts(staging, batches[-1:]))
    changes = [Append(LOADED_LISTS, validation_df), Append(LISTED_GAMES, new_games_df)]
    changes += loads.build_upserts(staging, [game_lists, batches[-1]])
    outcomes_df = _build_outcomes(
        games_df, Responses(BOX_SCORES, union_by_name(batch.rows for batch in batches))
    )
    return _commit_job(
        staging,
        changes,
        union_by_name([loaded_lists_df, validation_df]),
        outcomes_df,
        FAILED_GAMES,
    )


def load_standings_and_rosters(
    landing: TableSource,
    staging: Store,
    seasons: Sequence[str] | None = DEFAULT_SEASONS,
) -> IngestResult:
    """Load standings for the given seasons (None for all), then the roster of each listed team."""
    request_filter = lit(True) if seasons is None else col("season").isin(list(seasons))
    standings = Responses.of(
        read_landed(landing, STANDINGS).filter(request_filter), STANDINGS
    ).saved()
    teams_df = loads.get_listed_teams(standings)
    rosters = loads.get_matching_responses(
        teams_df, read_landed(landing, ROSTERS), ROSTERS
    )
    outcomes_df = _build_outcomes(teams_df.withColumn("skipped", lit(False)), rosters)
    validation_df = standings.rows.select(
        "fetch_id", "status", "out_of_scope"
    ).distinct()
    return _commit_job(
        staging,
        loads.build_upserts(staging, [standings, rosters]),
        validation_df,
        outcomes_df,
        FAILED_ROSTERS,
    )


def _parse_responses(landed_df: DataFrame, feed: Feed, staging: Store) -> Responses:
    """Validate and materialise landed responses, excluding box scores that are already quarantined.

    Incremental loads need few of the landed rows, so their fetch days are collected first, without reading the
    bodies. The scan can then skip the files of all other days.
    """
    if staging.changed_in(LOADED_LISTS):
        if feed is BOX_SCORES:
            landed_df = anti_join(
                landed_df,
                staging.read(QUARANTINE)
                .filter(col("source") == feed.name)
                .select("fetch_id"),
            )
        epoch_day = floor(unix_seconds("fetched_at") / _SECONDS_PER_DAY)
        landed_df = landed_df.filter(
            _fetched_on(
                [day for (day,) in landed_df.select(epoch_day).distinct().collect()]
            )
        )
    return Responses.of(landed_df, feed).saved()


def _fetched_on(epoch_days: list[int]) -> Column:
    """Build a filter for rows fetched on any of ``epoch_days``, as a balanced tree of range predicates."""
    if len(epoch_days) > 1:
        return _fetched_on(epoch_days[::2]) | _fetched_on(epoch_days[1::2])
    if not epoch_days:
        return lit(False)
    start, end = (
        timestamp_seconds(lit(day * _SECONDS_PER_DAY))
        for day in (epoch_days[0], epoch_days[0] + 1)
    )
    return (col("fetched_at") >= start) & (col("fetched_at") < end)


def _find_newly_listed_games(game_lists: Responses, known_df: DataFrame) -> DataFrame:
    """Return the (game, request) pairs that are new or have an earlier fetch time than in ``known_df``."""
    join_keys = ["game_id", *GAME_LISTS.request]
    games_df = game_lists.rows.withColumn("game_id", explode("records.game_id"))
    earliest_df = games_df.groupBy(*join_keys).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    conditions = [
        *(earliest_df[column].eqNullSafe(known_df[column]) for column in join_keys),
        known_df.fetched_at <= earliest_df.fetched_at,
    ]
    return earliest_df.join(hint_shuffle_hash(known_df), conditions, "left_anti")


def _flag_skipped_games(
    games_df: DataFrame, staging: Store, skip_staged: bool
) -> DataFrame:
    """Add a ``skipped`` flag, true if ``skip_staged`` is set and the game already has staged player rows."""
    if not skip_staged:
        return games_df.withColumn("skipped", lit(False))
    staged_counts_df = hint_shuffle_hash(
        staging.around(STG_PLAYER_BOX, games_df).groupBy("game_id").count()
    )
    flagged_df = games_df.join(staged_counts_df, "game_id", "left").select(
        "game_id", isnotnull("count").alias("skipped")
    )
    return materialise(flagged_df, "listed-games")


def _commit_job(
    staging: Store,
    changes: list[Change],
    listings_df: DataFrame,
    outcomes_df: DataFrame,
    failures_table: Table,
) -> IngestResult:
    """Commit a job's changes together with its failure updates, and count accepted and rejected listings."""
    known_failures_df = staging.read(failures_table)
    has_failed = col("outcome") == "failed"
    failed_df, resolved_df = (
        outcomes_df.filter(condition).select(*failures_table.key)
        for condition in (has_failed, ~has_failed)
    )
    failures_merge = Merge(
        failures_table,
        anti_join(failed_df, known_failures_df),
        stale=semi_join(known_failures_df, hint_shuffle_hash(resolved_df)),
        search=False,
    )

    is_accepted = expr(ACCEPTED_FILTER)
    out_of_scope_count = coalesce(F.sum(when(is_accepted, col("out_of_scope"))), lit(0))
    counts_df = listings_df.select(
        count_if(is_accepted), count_if(~is_accepted), out_of_scope_count
    )
    _, counts = run_concurrently(
        staging.spark,
        [lambda: staging.commit(*changes, failures_merge), counts_df.first],
    )
    log.info(
        "%d listings accepted, %d rejected, %d out-of-scope records skipped", *counts
    )
    return IngestResult(outcomes_df, *counts)


def _build_outcomes(requests_df: DataFrame, responses: Responses) -> DataFrame:
    request_columns = requests_df.drop("skipped").columns
    record_keys = arrays_zip(
        *(f"records.{column}" for column in responses.feed.record_key)
    )
    written_counts_df = (
        responses.rows.filter(ACCEPTED_FILTER)
        .select(*request_columns, explode_outer(record_keys).alias("key"))
        .groupBy(*request_columns)
        .agg(count_distinct("key").alias("written"))
    )
    return requests_df.join(
        hint_shuffle_hash(written_counts_df), request_columns, "left"
    ).selectExpr(
        *request_columns,
        "CASE WHEN skipped THEN 'skipped' WHEN written IS NULL THEN 'failed' ELSE 'loaded' END AS outcome",
        "coalesce(written, 0) AS rows_written",
    )


def build_game_report(result: IngestResult, staging: TableSource) -> DataFrame:
    """Report each listed game's outcome, with its staged row counts and point totals after the load."""
    report_df = result.outcomes
    for prefix, table in (("team", STG_GAMES), ("player", STG_PLAYER_BOX)):
        aggregates = count("*").alias(f"{prefix}_rows"), F.sum("pts").alias(
            f"{prefix}_pts"
        )
        report_df = report_df.join(
            staging.read(table).groupBy("game_id").agg(*aggregates), "game_id", "left"
        )
    count_columns = ["team_rows", "player_rows"]
    return report_df.select(
        *result.outcomes.columns, *count_columns, "team_pts", "player_pts"
    ).fillna(0, count_columns)


def build_team_report(result: IngestResult, staging: TableSource) -> DataFrame:
    """Report each listed team's outcome, with its conference, division and staged roster size after the load."""
    join_keys = ["season", "team_id"]
    roster_sizes_df = (
        staging.read(STG_PLAYERS)
        .groupBy(*join_keys)
        .agg(count("*").alias("roster_rows"))
    )
    return (
        result.outcomes.join(staging.read(STG_TEAMS), join_keys, "left")
        .join(roster_sizes_df, join_keys, "left")
        .select(
            *join_keys,
            "conference",
            "division",
            "outcome",
            "rows_written",
            "roster_rows",
        )
        .fillna(0, ["roster_rows"])
    )
