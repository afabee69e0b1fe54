"""Serving tables for the team and player pages, published in bulk and queried by id.

The tables are partitioned by a hash bucket of the id and sorted by id, so serving a page reads only a few
row groups from one bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, max_by, when

from boxmart.marts import players, teams
from boxmart.marts.form import FORM_GAMES
from boxmart.schemas import PLAYER_FACTS, TEAM_FACTS, Table
from boxmart.sources.store import Replace, Store
from boxmart.warehouse.star import StarSchema

SEASON_TYPES = ("regular", "playoffs", "playin")

_BUCKET_ROWS = 50_000
_MAX_BUCKETS = 1024


@dataclass(frozen=True)
class Page:
    """The page for an ``entity`` ('team' or 'player'), with one table per section: listing, summary, log and splits."""

    site: Store
    entity: str

    @property
    def id_column(self) -> str:
        return f"{self.entity}_id"

    @property
    def key(self) -> list[str]:
        return [self.id_column, "season_type"]

    def publish(
        self,
        log_keys: DataFrame,
        listing: DataFrame,
        log: Callable[[Column], DataFrame],
        **by_season_type: DataFrame,
    ) -> Self:
        """Overwrite all sections in one commit. ``log_keys`` has a row per game log entry and sets the bucket count.

        ``log`` takes the bucket expression and returns rows already partitioned by it, which avoids another shuffle.
        """
        num_buckets = min(log_keys.count() // _BUCKET_ROWS + 1, _MAX_BUCKETS)
        bucket_expr = _bucket(self.id_column, num_buckets)

        def build_replacement(section: str, df: DataFrame) -> Replace:
            ddl = ", ".join(map(" ".join, df.dtypes))
            return Replace(
                Table(
                    f"{self.entity}_{section}",
                    ddl,
                    (self.id_column,),
                    partitioned_by=bucket_expr,
                ),
                df,
            )

        def rebalance_by_bucket(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("bucket", F.expr(bucket_expr))
                .hint("rebalance", "bucket")
                .drop("bucket")
            )

        season_type_filter = col("season_type").isin(*SEASON_TYPES)
        changes = [
            build_replacement("listing", rebalance_by_bucket(listing)),
            build_replacement(
                "log", log(F.expr(bucket_expr)).filter(season_type_filter)
            ),
        ]
        changes += [
            build_replacement(
                section, rebalance_by_bucket(df.filter(season_type_filter))
            )
            for section, df in by_season_type.items()
        ]
        self.site.commit(*changes, marks={f"{self.entity} buckets": num_buckets})
        return self

    def read(self, section: str, entity_id: int | None = None) -> DataFrame:
        """Read a published section, optionally filtered to one ``entity_id``."""
        table = self.site.tables.get(f"{self.entity}_{section}")
        if table is None:
            raise LookupError(
                f"no {self.entity} page has been published in {self.site.root}"
            )
        if entity_id is None:
            return self.site.read(table)
        bucket = F.expr(
            _bucket(f"{entity_id:d}L", self.site.marks[f"{self.entity} buckets"])
        )
        return self.site.read(table, parts=[bucket]).filter(
            col(self.id_column) == entity_id
        )

    def serve(
        self, entity_id: int, season_type: str = SEASON_TYPES[0]
    ) -> dict[str, DataFrame]:
        """Return all sections for one id and season type. If no games match, all but the listing are empty."""
        season_type_filter = col("season_type") == season_type
        return {
            "listing": self.read("listing", entity_id),
            "summary": self.read("summary", entity_id).filter(season_type_filter),
            "log": self.read("log", entity_id)
            .filter(season_type_filter)
            .orderBy("game_no"),
            "splits": self.read("splits", entity_id)
            .filter(season_type_filter)
            .orderBy(desc("venue")),
        }


def _bucket(id_expr: str, num_buckets: int) -> str:
    return f"string(pmod(hash({id_expr}), {num_buckets}))"


def publish_teams(star: StarSchema, site: Store, window: int = FORM_GAMES) -> Page:
    """Publish the team page for all teams."""
    return Page(site, "team").publish(
        star.census(TEAM_FACTS, "team_id"),
        teams.listing(star),
        summary=teams.summary(star),
        log=lambda bucket: teams.game_log(star, window, bucket=bucket).select(
            "*", *teams.display_columns()
        ),
        splits=teams.venue_splits(star),
    )


def publish_players(
    star: StarSchema,
    site: Store,
    window: int = FORM_GAMES,
    least_games: int = players.MIN_GAMES,
) -> Page:
    """Publish the player page. Players need ``least_games`` games to be listed, but any player can be served by id."""
    return Page(site, "player").publish(
        star.census(PLAYER_FACTS, "player_id"),
        players.listing(star, least_games),
        summary=players.summary(star),
        log=lambda bucket: players.game_log(star, window, bucket=bucket).select(
            "*", *players.display_columns()
        ),
        splits=players.venue_splits(star).withColumn("ts_display", 100 * col("ts_pct")),
    )


def _build_headlines(
    page: Page, form: list[str], split: list[str]
) -> tuple[DataFrame, list[str]]:
    """Join the summaries of listed entities to their latest ``form`` metrics and ``split`` metrics pivoted by venue.

    Return the DataFrame and the names of the added metric columns.
    """
    latest_aggs = {f"latest_{name}": max_by(name, "game_no") for name in form}
    venue_aggs = {
        f"{venue.lower()}_{name}": F.max(when(col("venue") == venue, col(name)))
        for name in split
        for venue in ("Home", "Away")
    }
    headlines = page.read("summary").join(
        page.read("listing").drop("games", "ppg"), page.id_column
    )
    for section, aggs in (("log", latest_aggs), ("splits", venue_aggs)):
        aggregated = (
            page.read(section)
            .groupBy(*page.key)
            .agg(*(expr.alias(name) for name, expr in aggs.items()))
        )
        headlines = headlines.join(aggregated, page.key, "left")
    return headlines, [*latest_aggs, *venue_aggs]


def team_headlines(page: Page) -> DataFrame:
    """Return the headline metrics for each published team page."""
    headlines, metric_columns = _build_headlines(
        page, form=["roll_net"], split=["win_pct", "net_rating"]
    )
    team_columns = ["full_name", "abbreviation", "conference", "division"]
    record = concat_ws("\N{EN DASH}", "wins", "losses").alias("record")
    rating_columns = ["net_rating", "off_rating", "def_rating"]
    return headlines.select(
        *page.key,
        *team_columns,
        record,
        "win_pct",
        *rating_columns,
        "pace",
        *metric_columns,
    )


def player_headlines(page: Page) -> DataFrame:
    """Return the headline metrics for each listed player. ``is_default`` flags the player the page opens on."""
    headlines, metric_columns = _build_headlines(
        page, form=["roll_pts", "roll_ts"], split=["ppg", "ts_display"]
    )
    leading_scorer_id = (
        players.leading_scorer(page.read("listing")).select("player_id").scalar()
    )
    is_default = (col("player_id") == leading_scorer_id).alias("is_default")
    return headlines.select(
        *page.key,
        "label",
        is_default,
        "games",
        "mpg",
        "ppg",
        "rpg",
        "apg",
        "ts_pct",
        *metric_columns,
    )
