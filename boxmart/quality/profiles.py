"""Staging table profiles that support the modelling rules and measure source data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from boxmart.functions.columns import alias_columns
from boxmart.functions.games import split_matchup, is_home_first
from boxmart.functions.seasons import season_id_year, season_label, season_of
from boxmart.functions.text import cleaned, is_not_blank
from boxmart.operators.joins import union_by_name
from boxmart.schemas import STAGING_TABLES, STG_GAMES, STG_PLAYER_BOX, Table
from boxmart.sources.folder import TableSource


def team_totals(staging: TableSource) -> DataFrame:
    """Reconcile each team-game's points, rebounds and assists against the sums of its player rows."""
    join_keys = ["game_id", "team_id"]
    stats = ["pts", "reb", "ast"]
    player_totals_df = (
        staging.read(STG_PLAYER_BOX)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("player_rows"),
            *(F.sum(stat).alias(f"player_{stat}") for stat in stats),
        )
    )
    team_totals_df = staging.read(STG_GAMES).select(
        *join_keys,
        lit(True).alias("listed"),
        *(col(stat).alias(f"team_{stat}") for stat in stats),
    )
    status = expr("""CASE WHEN listed IS NULL THEN 'no_team_row'
                WHEN player_rows = 0 THEN 'no_players'
                WHEN team_pts IS NULL OR team_reb IS NULL OR team_ast IS NULL THEN 'unknown'
                WHEN team_pts = player_pts AND team_reb = player_reb AND team_ast = player_ast THEN 'match'
                ELSE 'mismatch' END""")
    return (
        player_totals_df.join(team_totals_df, join_keys, "full")
        .fillna(0, ["player_rows"])
        .withColumn("status", status)
        .drop("listed")
    )


def rows_per_game(staging: TableSource) -> DataFrame:
    """Count team and player rows per game. A game is complete if both tables contain two teams."""
    team_games_df = staging.read(STG_GAMES).selectExpr("game_id", "1 AS side")
    roster_sizes_df = (
        staging.read(STG_PLAYER_BOX)
        .groupBy("game_id", "team_id")
        .agg(count("*").alias("lines"))
    )
    return (
        union_by_name([team_games_df, roster_sizes_df])
        .groupBy("game_id")
        .agg(
            count("side").alias("team_rows"),
            coalesce(F.sum("lines"), lit(0)).alias("player_rows"),
            count("lines").alias("box_teams"),
        )
        .withColumn("complete", expr("team_rows = 2 AND box_teams = 2"))
    )


def parse_matchups(staging: TableSource) -> DataFrame:
    """Parse each team row's matchup into ``home`` and ``away`` teams, which are null if parsing fails."""
    home, away = split_matchup("matchup")
    team_games_df = staging.read(STG_GAMES)
    return team_games_df.select(
        "game_id",
        "team_id",
        "team_abbreviation",
        "matchup",
        *alias_columns(home=home, away=away),
    )


def disputed_matchups(staging: TableSource) -> DataFrame:
    """Return games with conflicting home or away teams, or an unparseable matchup."""
    return (
        parse_matchups(staging)
        .groupBy("game_id")
        .agg(
            count_distinct("home").alias("home_names"),
            count_distinct("away").alias("away_names"),
            count_if(isnull("home")).alias("unreadable_rows"),
        )
        .filter("home_names > 1 OR away_names > 1 OR unreadable_rows > 0")
    )


def naive_home_errors(staging: TableSource) -> DataFrame:
    """Return team rows that would be misclassified by assuming 'vs.' in the matchup means a home game."""
    home_flags = {
        "naive_is_home": is_home_first("matchup"),
        "is_home": col("team_abbreviation") == col("home"),
    }
    return (
        parse_matchups(staging)
        .withColumns(home_flags)
        .filter("naive_is_home <> is_home")
        .drop("home", "away")
    )


def absences(staging: TableSource) -> DataFrame:
    """Count each game's did-not-play (DNP) rows, and rows whose comment and minutes are inconsistent."""
    has_comment = col("commented")
    has_minutes = isnotnull("minutes")
    return (
        staging.read(STG_PLAYER_BOX)
        .withColumn("commented", is_not_blank("comment"))
        .groupBy("game_id")
        .agg(
            count("*").alias("lines"),
            count_if(has_comment).alias("dnp_lines"),
            count_if(~has_comment).alias("played_lines"),
            (count_if(has_comment) / count("*")).alias("dnp_share"),
            count_if(has_comment & has_minutes).alias("commented_with_minutes"),
            count_if(~has_comment & ~has_minutes).alias("silent_without_minutes"),
        )
    )


def nulls(staging: TableSource) -> DataFrame:
    """Count nulls in every staging column, and separately for player rows without a DNP comment."""

    def count_non_nulls(table: Table) -> DataFrame:
        """Count non-null values per column in one scan, labelling each row with the profiles it belongs to."""
        labels = all_labels = array(lit(table.name))
        if table is STG_PLAYER_BOX:
            all_labels = array_append(labels, "played_lines")
            labels = when(is_not_blank("comment"), labels).otherwise(all_labels)
        df = staging.read(table).withColumns({"names": labels, "row_count": lit(1)})
        # An all-null placeholder row keeps labels with no rows in the output without affecting the counts.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            all_labels.alias("names")
        )
        count_exprs = [
            expr(f"count({column}) AS {column}")
            for column in ("row_count", *table.columns)
        ]
        counts_df = (
            union_by_name([df, placeholder_df]).groupBy("names").agg(*count_exprs)
        )
        return counts_df.unpivot(["names", "row_count"], None, "column_name", "filled")

    return (
        union_by_name(map(count_non_nulls, STAGING_TABLES))
        .withColumn("table_name", explode("names"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(row_count - filled)").alias("null_count"),
        )
        .withColumn("null_share", try_divide("null_count", "row_count"))
    )


def starting_slots(staging: TableSource) -> DataFrame:
    """Return the frequency of each box score position and the number of players listed only at that position."""
    player_box_df = staging.read(STG_PLAYER_BOX)
    positions_df = player_box_df.select(
        "player_id", coalesce(cleaned("position"), lit("(blank)")).alias("slot")
    )
    position_counts_df = positions_df.groupBy("player_id", "slot").agg(
        count("*").alias("lines")
    )
    single_position_df = (
        position_counts_df.groupBy("player_id")
        .agg(
            F.min("slot").alias("slot"),
            (F.max("lines") == F.sum("lines")).alias("confined"),
        )
        .filter("confined")
    )
    return (
        union_by_name([position_counts_df, single_position_df])
        .groupBy("slot")
        .agg(
            F.sum("lines").alias("lines"),
            count("lines").alias("players"),
            count("confined").alias("only_here"),
        )
        .withColumn("share", col("lines") / player_box_df.select(count("*")).scalar())
        .select("slot", "lines", "share", "players", "only_here")
    )


def season_labels(staging: TableSource) -> DataFrame:
    """Compare the seasons derived from ``season_id`` and ``game_date``, with counts for each combination."""
    labels = {
        "id_season": coalesce(
            season_label(season_id_year(col("season_id"))), lit("invalid")
        ),
        "date_season": season_of("game_date"),
    }
    return (
        staging.read(STG_GAMES)
        .withColumns(labels)
        .groupBy(*labels)
        .agg(
            expr("id_season = date_season").alias("agrees"),
            count("*").alias("team_rows"),
            count_distinct("game_id").alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
