"""Source health and load freshness monitors. Both jobs aggregate in Spark's state store and merge the updated rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
)

from boxmart.functions.games import in_scope
from boxmart.functions.seasons import utc_hour
from boxmart.ingest.feeds import BOX_SCORES
from boxmart.operators.joins import union_by_name, anti_join
from boxmart.schemas import STG_GAMES, STG_PLAYER_BOX, Table
from boxmart.sources.folder import Folder, StreamSource, TableSource
from boxmart.sources.store import Change, Merge, Replace, Store
from boxmart.streaming.loads import read_validated_stream
from boxmart.streaming.runner import MaterialiseFn, StreamJob

GRACE_PERIOD = timedelta(hours=72)

SOURCE_HEALTH = Table(
    "source_health",
    "hour_start timestamp, responses bigint, loaded bigint, empty bigint, unreadable bigint, "
    "missing_fields bigint, bad_values bigint, lines bigint",
    key=("hour_start",),
)
# Listed games without an on-time box score. The alert is null until the grace period expires.
WATCHED_GAMES = Table(
    "watched_games",
    "game_id string, listed_at timestamp, boxed_at timestamp, alert string",
    key=("game_id",),
)
# Single-row table holding the high-water mark of ingested_at.
LOAD_CLOCK = Table("load_clock", "seen_at timestamp", key=())


def source_health(landing: Folder, store: Store) -> StreamJob:
    """Build the job that counts box score responses by UTC hour and validation outcome.

    Empty responses are counted separately, because a source returning valid but empty payloads never fails a load.
    """
    rejected_statuses = ("unreadable", "missing_fields", "bad_values")
    hourly_counts = (
        read_validated_stream(landing, BOX_SCORES, once=True)
        .verdicts()
        .select(utc_hour("fetched_at").alias("hour_start"), "status", "kept_rows")
        .groupBy("hour_start")
        .agg(
            count("*").alias("responses"),
            count_if(col("kept_rows") > 0).alias("loaded"),
            count_if(col("kept_rows") == 0).alias("empty"),
            *(
                count_if(col("status") == status).alias(status)
                for status in rejected_statuses
            ),
            coalesce(F.sum("kept_rows"), lit(0)).alias("lines"),
        )
    )
    return StreamJob(
        "source_health",
        hourly_counts,
        store,
        lambda batch_df, materialise: [Merge(SOURCE_HEALTH, materialise(batch_df))],
    )


def overdue_box_scores(
    staging: StreamSource, store: Store, grace_period: timedelta = GRACE_PERIOD
) -> StreamJob:
    """Build the job that flags listed games whose box score is not loaded within ``grace_period``.

    Elapsed time is based on ingested_at rather than wall-clock time, so a replay raises the same alerts.
    """
    listings = staging.stream(STG_GAMES).selectExpr(
        "game_id", "ingested_at AS listed_at"
    )
    stat_lines = staging.stream(STG_PLAYER_BOX).selectExpr(
        "game_id", "ingested_at AS boxed_at"
    )
    game_timestamps = (
        union_by_name([listings, stat_lines])
        .groupBy("game_id")
        .agg(
            F.min("listed_at").alias("listed_at"),
            F.min("boxed_at").alias("boxed_at"),
            F.max(coalesce("listed_at", "boxed_at")).alias("seen_at"),
        )
    )

    def process_batch(batch_df: DataFrame, materialise: MaterialiseFn) -> list[Change]:
        updated_games = materialise(batch_df)
        high_water_mark = union_by_name([store.read(LOAD_CLOCK), updated_games]).select(
            F.max("seen_at").alias("seen_at")
        )
        delay_micros = unix_micros(
            coalesce("boxed_at", high_water_mark.scalar())
        ) - unix_micros("listed_at")
        alert_type = when(isnull("boxed_at"), "missing").otherwise("late")
        alert = when(
            delay_micros > grace_period // timedelta(microseconds=1), alert_type
        )
        pending_games = anti_join(
            store.read(WATCHED_GAMES).filter("alert IS NULL"),
            updated_games.select("game_id"),
        )
        evaluated_games = materialise(
            union_by_name([pending_games, updated_games])
            .filter(in_scope("game_id"))
            .withColumn("alert", alert)
        )
        watched_games = evaluated_games.filter(
            "listed_at IS NOT NULL AND (boxed_at IS NULL OR alert IS NOT NULL)"
        )
        return [
            Replace(LOAD_CLOCK, high_water_mark),
            Merge(WATCHED_GAMES, watched_games, evaluated_games.select("game_id")),
        ]

    return StreamJob("overdue_box_scores", game_timestamps, store, process_batch)


def get_alerts(store: TableSource) -> DataFrame:
    """Return the games whose box score is flagged as 'late' or 'missing'."""
    return store.read(WATCHED_GAMES).filter("alert IS NOT NULL")
