"""Read-only audits of landed responses and the changes that loading them would make."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_join,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    date_format,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    try_add,
    when,
    zip_with,
)

from boxmart.functions.columns import flag_names, record, pipe_column
from boxmart.functions.games import game_type, in_scope
from boxmart.functions.seasons import season_of
from boxmart.functions.text import strict_cast
from boxmart.ingest.feeds import BOX_SCORES, FEEDS, GAME_LISTS, Feed
from boxmart.ingest.layouts import SIDES, BoxScoreLayout, get_layout
from boxmart.ingest.responses import (
    ACCEPTED_FILTER,
    Responses,
    classify_responses,
    read_landed,
)
from boxmart.operators.changes import diff_rows
from boxmart.operators.joins import union_by_name
from boxmart.schemas import STG_GAMES, STG_PLAYER_BOX
from boxmart.sources.folder import TableSource

# Date format that the source expects in request parameters.
REQUEST_DATE_FORMAT = "MM/dd/yyyy"


@cache
def _drifted_fields(feed: Feed) -> Column:
    layout, body = get_layout(feed), col("body")
    extra_fields = array_except(layout.field_names(body), lit(list(feed.fields)))

    def tag_fields(kind: str, fields: Column) -> Column:
        return transform(fields, lambda field: record(field=field, kind=lit(kind)))

    def build_drift_records(decoded: Column) -> Column:
        return when(
            decoded.isNotNull(),
            concat(
                tag_fields("missing", decoded.missing),
                tag_fields("extra", extra_fields),
            ),
        )

    return pipe_column(layout.decode(body), build_drift_records)


def schema_drift(landing: TableSource) -> DataFrame:
    """Report missing mapped fields and extra unmapped fields in parseable responses, per source."""
    drift_df = union_by_name(
        read_landed(landing, feed).select(
            lit(feed.name).alias("source"),
            "fetch_id",
            "fetched_at",
            inline(_drifted_fields(feed)),
        )
        for feed in FEEDS
    )
    return drift_df.groupBy("source", "field", "kind").agg(
        count_distinct("fetch_id").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def game_scope(landing: TableSource) -> DataFrame:
    """Count records in accepted game lists by game type, before scope filtering and deduplication."""
    game_id_index = list(GAME_LISTS.fields).index("GAME_ID")
    raw_records = get_layout(GAME_LISTS).decode(col("body")).texts
    game_ids = transform(
        raw_records, lambda values: strict_cast(values[game_id_index], "string")
    )
    return (
        classify_responses(read_landed(landing, GAME_LISTS), GAME_LISTS)
        .filter(ACCEPTED_FILTER)
        .select("fetch_id", posexplode(game_ids).alias("place", "game_id"))
        .filter("game_id IS NOT NULL")
        .groupBy(
            game_type("game_id").alias("game_type"),
            in_scope("game_id").alias("in_scope"),
        )
        .agg(
            count_distinct("fetch_id", "place").alias("records"),
            count_distinct("game_id").alias("games"),
            count_distinct("fetch_id").alias("responses"),
        )
    )


def reported_totals(landing: TableSource) -> DataFrame:
    """Reconcile the sum of raw player points with the reported total for both teams in each accepted box score."""

    def parse_points(entity: Column) -> Column:
        return strict_cast(entity.statistics.points, "bigint")

    def compute_totals(team: Column, side: Column) -> Column:
        player_points = array_compact(transform(team.players, parse_points))
        points_sum = aggregate(player_points, lit(0).cast("bigint"), try_add)
        return record(
            side=side, sum_of_players=points_sum, team_total=parse_points(team)
        )

    statistics_ddl = "statistics: struct<points: string>"
    teams = BoxScoreLayout().teams(
        col("body"),
        f"struct<{statistics_ddl}, players: array<struct<{statistics_ddl}>>>",
    )
    return (
        classify_responses(read_landed(landing, BOX_SCORES), BOX_SCORES)
        .filter(ACCEPTED_FILTER)
        .select(
            "fetch_id",
            "game_id",
            inline(zip_with(teams, lit(list(SIDES)), compute_totals)),
        )
        .select("fetch_id", "side", "game_id", "sum_of_players", "team_total")
        .distinct()
        .withColumn("matches", col("sum_of_players") == col("team_total"))
    )


def corrections(landing: TableSource, staging: TableSource) -> DataFrame:
    """Return the staged player rows that loading the landed box scores would update, with the changed columns."""
    compare_columns = sorted(set(STG_PLAYER_BOX.values) - {"ingested_at"})
    changed_columns = flag_names(
        **{
            name: expr(f"old.{name} IS DISTINCT FROM new.{name}")
            for name in compare_columns
        }
    )
    incoming_df = Responses.of(
        read_landed(landing, BOX_SCORES), BOX_SCORES
    ).newest_records()
    return diff_rows(
        staging.read(STG_PLAYER_BOX),
        incoming_df,
        STG_PLAYER_BOX.only(*compare_columns),
        "inner",
    ).select(
        *STG_PLAYER_BOX.key,
        array_join(changed_columns, ",").alias("changed"),
        col("old.minutes").alias("old_minutes"),
        col("new.minutes").alias("new_minutes"),
        expr("bigint(new.pts) - old.pts").alias("pts_change"),
    )


def find_games_missing_box_scores(staging: TableSource) -> DataFrame:
    """Return staged in-scope games with no player rows, which a catch-up run still needs to load."""
    return (
        staging.read(STG_GAMES)
        .filter(in_scope("game_id"))
        .groupBy("game_id")
        .agg(F.max("game_date").alias("game_date"), count("*").alias("team_rows"))
        .join(
            staging.read(STG_PLAYER_BOX).select("game_id").distinct(),
            "game_id",
            "left_anti",
        )
        .select(
            "game_id", "game_date", season_of("game_date").alias("season"), "team_rows"
        )
    )


def unanswered_requests(landing: TableSource) -> DataFrame:
    """Return the requests that the fetcher should retry because all their responses were rejected."""

    def format_parameter(name: str, sql_type: str) -> Column:
        value = (
            date_format(name, REQUEST_DATE_FORMAT)
            if sql_type == "date"
            else col(name).cast("string")
        )
        return concat(lit(f"{name}="), value)

    def read_attempts(feed: Feed) -> DataFrame:
        query_string = concat_ws(
            "&",
            *(
                format_parameter(name, feed.landing.types[name])
                for name in feed.request
            ),
        )
        return classify_responses(read_landed(landing, feed), feed).select(
            lit(feed.name).alias("source"),
            query_string.alias("request"),
            "fetch_id",
            "fetched_at",
            "status",
        )

    return (
        union_by_name(map(read_attempts, FEEDS))
        .groupBy("source", "request")
        .agg(
            bool_or(expr(ACCEPTED_FILTER)).alias("answered"),
            count_distinct("fetch_id").alias("attempts"),
            F.max("fetched_at").alias("last_tried"),
            max_by("status", struct("fetched_at", "fetch_id")).alias("last_status"),
        )
        .filter("NOT answered")
        .drop("answered")
    )
