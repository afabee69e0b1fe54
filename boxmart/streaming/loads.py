"""Streaming jobs that update the staging tables and player totals as responses land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from boxmart.functions.games import in_scope
from boxmart.functions.metrics import true_shooting
from boxmart.ingest import loads
from boxmart.ingest.feeds import BOX_SCORES, Feed
from boxmart.ingest.responses import Responses
from boxmart.operators.joins import semi_join, union_by_name
from boxmart.schemas import STG_PLAYER_BOX, Table
from boxmart.sources.folder import Folder
from boxmart.sources.store import Change, Merge, Replace, Store
from boxmart.streaming.runner import MaterialiseFn, StreamJob

PLAYER_TOTALS = Table(
    "player_totals",
    "player_id bigint, games bigint, pts bigint, reb bigint, ast bigint, fga bigint, fta bigint, "
    "ts_pct double",
    key=("player_id",),
)
_COUNT_COLUMNS = ("pts", "reb", "ast", "fga", "fta")


def read_validated_stream(landing: Folder, feed: Feed, once: bool = False) -> Responses:
    """Stream a feed's responses, repartitioning before parsing because the files are highly compressed.

    With ``once``, the same shuffle also deduplicates on fetch_id, so duplicates are never parsed.
    """
    stream_df = landing.stream(feed.landing)
    num_partitions = int(landing.spark.conf.get("spark.sql.shuffle.partitions"))
    return Responses.of(
        (
            stream_df.dropDuplicates(["fetch_id"])
            if once
            else stream_df.repartition(num_partitions)
        ),
        feed,
    )


def staging_load(landing: Folder, staging: Store, feed: Feed) -> StreamJob:
    """Build the job that upserts a feed's responses. A late-arriving older response never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, materialise: MaterialiseFn) -> list[Change]:
        return loads.build_upserts(staging, [Responses(feed, materialise(batch_df))])

    return StreamJob(
        f"{feed.name}_load",
        read_validated_stream(landing, feed).rows,
        staging,
        process_batch,
    )


def _contributions(stat_lines: DataFrame, sign: int) -> DataFrame:
    multiplier = lit(sign).cast("bigint")
    return stat_lines.filter(isnotnull("minutes") & in_scope("game_id")).select(
        "player_id",
        multiplier.alias("games"),
        *((multiplier * col(column)).alias(column) for column in _COUNT_COLUMNS),
    )


def _sum_contributions(*contributions: DataFrame) -> DataFrame:
    sums = [F.sum(column).alias(column) for column in ("games", *_COUNT_COLUMNS)]
    return (
        union_by_name(contributions)
        .groupBy("player_id")
        .agg(*sums)
        .filter("games > 0")
        .withColumn("ts_pct", true_shooting())
    )


def _recompute_totals(staging: Store) -> None:
    """Compute all totals on the first run. Later runs recompute only players with rows since loaded by another job."""
    stat_lines = staging.read(BOX_SCORES.stored)
    totals_version = staging.changed_in(PLAYER_TOTALS)
    if PLAYER_TOTALS.name not in staging.tables:
        staging.commit(
            Replace(PLAYER_TOTALS, _sum_contributions(_contributions(stat_lines, 1)))
        )
    elif staging.changed_in(STG_PLAYER_BOX) > totals_version:
        player_ids = (
            stat_lines.filter(col("loaded_in") > totals_version)
            .select("player_id")
            .distinct()
        )
        staging.commit(
            Merge(
                PLAYER_TOTALS,
                _sum_contributions(
                    _contributions(semi_join(stat_lines, player_ids), 1)
                ),
                player_ids,
            )
        )


def player_totals(landing: Folder, staging: Store) -> StreamJob:
    """Like ``staging_load`` for box scores, but also update each player's totals in the same commits.

    The totals are synchronised with the staged rows when the job is created. Each micro-batch then adds the rows
    it upserts and subtracts the rows they replace.
    """
    _recompute_totals(staging)

    def process_batch(batch_df: DataFrame, materialise: MaterialiseFn) -> list[Change]:
        responses = Responses(BOX_SCORES, materialise(batch_df))
        upserts_df = materialise(loads.winners(staging, responses))
        replaced_df = staging.find(
            STG_PLAYER_BOX, upserts_df.select(*STG_PLAYER_BOX.key)
        )
        player_ids = upserts_df.select("player_id").distinct()
        previous_totals = semi_join(staging.read(PLAYER_TOTALS), player_ids)
        totals = _sum_contributions(
            previous_totals,
            _contributions(upserts_df, 1),
            _contributions(replaced_df, -1),
        )
        return [
            loads.staged(staging, BOX_SCORES, upserts_df),
            loads.quarantine(staging, responses.verdicts()),
            Merge(PLAYER_TOTALS, totals, player_ids),
        ]

    return StreamJob(
        "player_totals",
        read_validated_stream(landing, BOX_SCORES).rows,
        staging,
        process_batch,
    )
