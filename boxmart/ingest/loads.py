"""Upsert accepted responses into staging and quarantine rejected ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from boxmart.ingest.feeds import FEEDS, ROSTERS, STANDINGS, Feed
from boxmart.ingest.responses import (
    ACCEPTED_FILTER,
    RECENCY_COLUMNS,
    Responses,
    read_landed,
)
from boxmart.operators.joins import (
    semi_join,
    union_by_name,
    hint_shuffle_hash,
    anti_join,
)
from boxmart.schemas import QUARANTINE
from boxmart.session import run_concurrently
from boxmart.sources.folder import TableSource
from boxmart.sources.scratch import materialise
from boxmart.sources.store import Append, Change, Merge, Store


def quarantine(staging: Store, validation_df: DataFrame) -> Append:
    """Build an append that quarantines each rejected response once, with its rejection reason."""
    rejected_df = validation_df.filter(f"NOT {ACCEPTED_FILTER}").select(
        *QUARANTINE.columns
    )
    return Append(
        QUARANTINE, anti_join(rejected_df, staging.read(QUARANTINE.only())).distinct()
    )


def winners(staging: Store, responses: Responses) -> DataFrame:
    """Return the latest record per key, unless the staged row comes from a response that is at least as recent."""
    table = responses.feed.stored
    latest_df = responses.newest_records()
    if not staging.changed_in(table):
        return latest_df
    staged_df = staging.find(table, responses.keys()).filter("fetch_id IS NOT NULL")
    staged_recency_df = staged_df.select(
        *table.key, struct(*RECENCY_COLUMNS).alias("held")
    )
    is_newer = isnull("held") | (struct(*RECENCY_COLUMNS) > col("held"))
    return (
        latest_df.join(hint_shuffle_hash(staged_recency_df), list(table.key), "left")
        .filter(is_newer)
        .drop("held")
    )


def staged(staging: Store, feed: Feed, updates_df: DataFrame) -> Merge:
    """Build a merge that upserts a feed's rows, tagged with the store's next commit version."""
    return Merge(
        feed.stored, updates_df.withColumn("loaded_in", lit(staging.version + 1))
    )


def build_upserts(staging: Store, batches: Sequence[Responses]) -> list[Change]:
    """Build the upserts and quarantine append for materialised responses, given one batch per feed.

    The latest record per key overwrites the entire staged row, including with nulls. Nothing is deleted, and the
    load is idempotent: reloading the same responses writes nothing.
    """
    update_dfs = run_concurrently(
        staging.spark, [partial(winners, staging, batch) for batch in batches]
    )
    merges = [staged(staging, batch.feed, df) for batch, df in zip(batches, update_dfs)]
    return [
        *merges,
        quarantine(staging, union_by_name(batch.verdicts() for batch in batches)),
    ]


def get_listed_teams(standings: Responses) -> DataFrame:
    """Return the (season, team_id) pairs in accepted standings."""
    return standings.keys().select("season", "team_id")


def get_matching_responses(
    requests_df: DataFrame, landed_df: DataFrame, feed: Feed
) -> Responses:
    """Validate and materialise the landed responses matching ``requests_df``. Unmatched rows are not parsed."""
    return Responses.of(semi_join(landed_df, requests_df), feed).saved()


def _read_responses(landing: TableSource, feed: Feed) -> Responses:
    if feed is ROSTERS:
        teams_df = get_listed_teams(
            Responses.of(read_landed(landing, STANDINGS), STANDINGS)
        )
        return get_matching_responses(teams_df, read_landed(landing, ROSTERS), ROSTERS)
    return Responses.of(read_landed(landing, feed), feed).saved()


def load(landing: TableSource, staging: Store, feeds: Sequence[Feed] = FEEDS) -> None:
    """Load all landed responses for the feeds. Rosters are loaded only for teams in the landed standings."""
    batches = run_concurrently(
        staging.spark, [partial(_read_responses, landing, feed) for feed in feeds]
    )
    staging.commit(*build_upserts(staging, batches))


def verdicts(landing: TableSource) -> DataFrame:
    """Return the validation result for each landed row across all feeds."""
    return union_by_name(
        Responses.of(read_landed(landing, feed), feed).verdicts() for feed in FEEDS
    )


def validate_responses(landing: TableSource, staging: Store) -> DataFrame:
    """Validate every landed response and quarantine the rejected ones, without loading any records."""
    validation_df = materialise(verdicts(landing), "verdicts")
    staging.commit(quarantine(staging, validation_df))
    return validation_df.select(
        "source", "fetch_id", "status", "missing", "kept_rows"
    ).distinct()
