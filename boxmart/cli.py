"""Load, build, check and read a box-score warehouse. The exit status is 1 if a load or a check fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boxmart.functions.seasons import today
from boxmart.ingest import audits, loads
from boxmart.ingest import jobs as ingest_jobs
from boxmart.ingest.feeds import BOX_SCORES, FEEDS, GAME_LISTS
from boxmart.marts import distributions, league, pages, players, teams
from boxmart.models import anomalies, forecasts, ratings, styles
from boxmart.plans.nightly import build_nightly_report, run_nightly
from boxmart.plans.rebuild import build_and_audit
from boxmart.quality import checks, constraints, profiles
from boxmart.quality.report import Verdict
from boxmart.schemas import QUARANTINE, STAGING_TABLES, STAR_TABLES, STG_TEAMS
from boxmart.session import session_builder
from boxmart.sources.folder import Folder
from boxmart.sources.landing import create, land
from boxmart.sources.store import StoreStreamSource, Store
from boxmart.streaming import facts as fact_streams
from boxmart.streaming import loads as load_streams
from boxmart.streaming import monitors
from boxmart.warehouse import jobs as warehouse_jobs
from boxmart.warehouse.star import StoredStar

log = logging.getLogger(__name__)


class Home:
    """A deployment's folder: ``landing`` holds the landed tables, and the other folders are stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.landing = Folder(spark, f"{path}/landing")

    def store(self, name: str, seed: Folder | None = None) -> Store:
        return Store(self.spark, f"{self.path}/{name}", seed)

    @cached_property
    def staging(self) -> Store:
        return self.store("staging")

    @cached_property
    def warehouse(self) -> Store:
        return self.store("warehouse")

    @property
    def star(self) -> StoredStar:
        return StoredStar(self.warehouse)


# Each report takes the home and the run date.
REPORTS: dict[str, Callable[[Home, date], DataFrame]] = {
    "teams": lambda home, _: teams.listing(home.star),
    "team-summary": lambda home, _: teams.summary(home.star),
    "team-log": lambda home, _: teams.game_log(home.star),
    "team-splits": lambda home, _: teams.venue_splits(home.star),
    "season-to-date": lambda home, _: teams.season_to_date(home.star),
    "head-to-head": lambda home, _: teams.head_to_head(home.star),
    "against-playoff-teams": lambda home, _: teams.against_playoff_teams(home.star),
    "standings": lambda home, _: teams.standings(
        home.star, home.staging.read(STG_TEAMS)
    ),
    "players": lambda home, _: players.listing(home.star),
    "player-summary": lambda home, _: players.summary(home.star),
    "player-log": lambda home, _: players.game_log(home.star),
    "player-splits": lambda home, _: players.venue_splits(home.star),
    "per-36": lambda home, _: players.per_36(home.star),
    "leaders": lambda home, _: players.leaders(home.star),
    "stints": lambda home, _: players.stints(home.staging),
    "starters-and-bench": lambda home, _: players.starters_and_bench(home.staging),
    "seasons": lambda home, _: league.seasons(home.star),
    "league-trends": lambda home, _: league.trends(home.star),
    "chart-series": lambda home, _: league.chart_series(home.star),
    "activity": lambda home, _: distributions.activity(home.star),
    "metric-quantiles": lambda home, _: distributions.metric_quantiles(home.star),
    "line-percentiles": lambda home, _: distributions.line_percentiles(home.star),
    "adjusted-ratings": lambda home, _: ratings.adjusted_net_ratings(home.star),
    "win-strengths": lambda home, _: ratings.win_strengths(home.star),
    "plus-minus": lambda home, _: ratings.adjusted_plus_minus(home.star),
    "free-throw-weights": lambda home, _: ratings.free_throw_weights(home.star),
    "home-win-odds": lambda home, day: forecasts.predict_home_wins(
        home.star, cutoff=day
    ),
    "points-forecast": lambda home, day: forecasts.predict_player_points(
        home.star, cutoff=day
    ),
    "positions": lambda home, _: styles.positions(home.star),
    "roles": lambda home, _: styles.roles(home.star),
    "anomalies": lambda home, _: anomalies.find_anomalous_counts(home.star),
    "bad-lines": lambda home, _: checks.bad_lines(home.warehouse),
    "implausible-sides": lambda home, _: checks.implausible_sides(home.warehouse),
    "unmirrored-ratings": lambda home, _: checks.unmirrored_ratings(home.warehouse),
    "uncovered-games": lambda home, _: checks.uncovered_games(
        home.warehouse, home.staging
    ),
    "short-rosters": lambda home, day: checks.short_rosters(home.warehouse, day),
    "constraints": lambda home, _: constraints.summary(home.warehouse),
    "repeated-keys": lambda home, _: constraints.repeated_keys(
        home.warehouse, STAR_TABLES
    ),
    "repeated-staging-keys": lambda home, _: constraints.repeated_keys(
        home.staging, STAGING_TABLES
    ),
    "dangling-keys": lambda home, _: constraints.dangling_keys(home.warehouse),
    "missing-values": lambda home, _: constraints.missing_values(home.warehouse),
    "rows-per-game": lambda home, _: profiles.rows_per_game(home.staging),
    "disputed-matchups": lambda home, _: profiles.disputed_matchups(home.staging),
    "absences": lambda home, _: profiles.absences(home.staging),
    "starting-slots": lambda home, _: profiles.starting_slots(home.staging),
    "season-labels": lambda home, _: profiles.season_labels(home.staging),
    "team-totals": lambda home, _: profiles.team_totals(home.staging),
    "nulls": lambda home, _: profiles.nulls(home.staging),
    "quarantine": lambda home, _: home.staging.read(QUARANTINE),
    "schema-drift": lambda home, _: audits.schema_drift(home.landing),
    "game-scope": lambda home, _: audits.game_scope(home.landing),
    "reported-totals": lambda home, _: audits.reported_totals(home.landing),
    "unanswered-requests": lambda home, _: audits.unanswered_requests(home.landing),
    "corrections": lambda home, _: audits.corrections(home.landing, home.staging),
    "missing-box-scores": lambda home, _: audits.find_games_missing_box_scores(
        home.staging
    ),
}

# Each stream takes what it follows and its store.
STREAMS = {
    "game-lists": lambda source, store: load_streams.staging_load(
        source, store, GAME_LISTS
    ),
    "box-scores": lambda source, store: load_streams.staging_load(
        source, store, BOX_SCORES
    ),
    "player-totals": load_streams.player_totals,
    "team-facts": fact_streams.team_facts,
    "player-facts": fact_streams.player_facts,
    "team-form": fact_streams.team_form,
    "source-health": monitors.source_health,
    "overdue-box-scores": monitors.overdue_box_scores,
}
_INGEST_STREAMS = ("game-lists", "box-scores", "player-totals")
_DOWNSTREAM_STREAMS = ("team-facts", "player-facts", "team-form", "overdue-box-scores")
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _init(home: Home, args: argparse.Namespace) -> None:
    """Create the landing tables, and start staging empty or from a folder with the four staging tables."""
    staging = home.store("staging", seed=args.seed and Folder(home.spark, args.seed))
    if staging.version:
        raise SystemExit(f"{staging.root} is already in use")
    for feed in FEEDS:
        create(home.landing, feed.landing)
    staging.commit()


def _land(home: Home, args: argparse.Namespace) -> None:
    """Append saved response files to a landing table."""
    land(home.landing, _FEEDS_BY_NAME[args.feed].landing, args.folder)


def _load(home: Home, _: argparse.Namespace) -> None:
    """Upsert everything that has landed into staging."""
    loads.load(home.landing, home.staging)


def _dates(home: Home, args: argparse.Namespace) -> int:
    """Load the games of some dates, by default yesterday's, refreshing their box scores."""
    return ingest_jobs.load_dates(
        home.landing, home.staging, args.dates or None
    ).exit_code()


def _backfill(home: Home, args: argparse.Namespace) -> int:
    """Load whole seasons, skipping games that have a box score. A stop keeps the commits that are done."""
    seasons = (
        ingest_jobs.backfill(home.landing, home.staging, [season], args.commits)
        for season in args.seasons
    )
    return max(ingested.exit_code() for ingested in seasons)


def _catch_up(home: Home, args: argparse.Namespace) -> int:
    """Load the games that staging lacks of the current season."""
    return ingest_jobs.catch_up(home.landing, home.staging, args.run_date).exit_code()


def _rosters(home: Home, args: argparse.Namespace) -> int:
    """Load standings and the rosters of the teams in them."""
    return ingest_jobs.load_standings_and_rosters(
        home.landing, home.staging, args.seasons
    ).exit_code()


def _build(home: Home, _: argparse.Namespace) -> None:
    """Build the warehouse from scratch and report the constraints that it breaks."""
    build_and_audit(home.staging, home.warehouse)
    warehouse_jobs.summarise_tables(home.warehouse).show(truncate=False)


def _refresh(home: Home, args: argparse.Namespace) -> None:
    """Upsert what has been loaded since the last build or refresh into the warehouse."""
    refreshed = warehouse_jobs.refresh(home.staging, home.warehouse, full=args.full)
    warehouse_jobs.refresh_counts(home.warehouse, refreshed).show(truncate=False)


def _check(home: Home, args: argparse.Namespace) -> int:
    """Run the thirteen quality checks on the stored warehouse."""
    verdict = Verdict.on(home.warehouse, home.staging, args.run_date)
    print(verdict)
    return verdict.exit_code(args.strict)


def _nightly(home: Home, args: argparse.Namespace) -> int:
    """Catch up, refresh the warehouse if the load was clean, and check it."""
    night = run_nightly(home.landing, home.staging, home.warehouse, args.run_date)
    build_nightly_report(night, home.warehouse).show(vertical=True)
    print(night.verdict or "The warehouse was left as it is.")
    return night.exit_code(args.strict)


def _publish(home: Home, _: argparse.Namespace) -> None:
    """Publish the tables behind the team and player pages."""
    site = home.store("site")
    pages.publish_teams(home.star, site)
    pages.publish_players(home.star, site)


def _page(home: Home, args: argparse.Namespace) -> None:
    """Show the published page of one team or player."""
    for part, rows in (
        pages.Page(home.store("site"), args.entity)
        .serve(args.id, args.season_type)
        .items()
    ):
        print(part)
        rows.show(args.rows, truncate=False)


def _scoreboard(home: Home, args: argparse.Namespace) -> None:
    """Show the games of one day, by default yesterday."""
    league.get_scoreboard(home.star, args.day).orderBy("game_id").show(
        args.rows, truncate=False
    )


def _report(home: Home, args: argparse.Namespace) -> None:
    """Show a report, or write all of it to a new folder."""
    rows = REPORTS[args.name](home, args.run_date)
    if args.out:
        rows.write.save(args.out, format=args.format, header=True)
    else:
        rows.show(args.rows, truncate=False)


def _stream(home: Home, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with an interval."""
    path = args.source or (
        home.staging.root if args.name in _DOWNSTREAM_STREAMS else home.landing.path
    )
    followed = Store(home.spark, path)
    source = Folder(home.spark, path, args.files_per_batch)
    if followed.version and args.name in _DOWNSTREAM_STREAMS:
        source = StoreStreamSource(followed, args.files_per_batch)
    store = home.staging if args.name in _INGEST_STREAMS else home.store(args.name)
    STREAMS[args.name](source, store).start(args.interval).awaitTermination()


def _show(home: Home, args: argparse.Namespace) -> None:
    """Show a stored table, or list the tables of a store."""
    store = home.store(args.store)
    if args.table in store.tables:
        store.read(store.tables[args.table]).show(args.rows, truncate=False)
    elif args.table:
        raise SystemExit(f"{store.root} has no table {args.table}")
    else:
        print(*store.tables, sep="\n")


def _compact(home: Home, args: argparse.Namespace) -> None:
    """Fold the additions and corrections of many loads into the partitions of a store."""
    home.store(args.store).compact()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxmart", description=__doc__)
    parser.add_argument(
        "home", help="the folder that holds landing, staging and the warehouse"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    dated, strict, shown, stored = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    dated.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today(),
        help="default: today in UTC",
    )
    strict.add_argument("--strict", action="store_true", help="fail on warnings too")
    shown.add_argument("--rows", type=int, default=100, help="how many rows to show")
    stored.add_argument(
        "store", help="staging, warehouse, site, or the name of a stream"
    )

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=options, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_init).add_argument(
        "--seed", help="its files are used in place and never changed"
    )
    landing = command(_land)
    landing.add_argument("feed", choices=_FEEDS_BY_NAME)
    landing.add_argument(
        "folder", help="holds the files in folders named like game_id=0022500001"
    )
    command(_load)
    command(_dates).add_argument("dates", nargs="*", type=date.fromisoformat)
    backfill = command(_backfill)
    backfill.add_argument("seasons", nargs="+")
    backfill.add_argument(
        "--commits", type=int, default=4, help="in how many parts each season is stored"
    )
    command(_catch_up, dated)
    command(_rosters).add_argument(
        "seasons", nargs="*", default=ingest_jobs.DEFAULT_SEASONS
    )
    command(_build)
    command(_refresh).add_argument(
        "--full", action="store_true", help="compare all games, loaded or not"
    )
    command(_check, dated, strict)
    command(_nightly, dated, strict)
    command(_publish)
    page = command(_page, shown)
    page.add_argument("entity", choices=("team", "player"))
    page.add_argument("id", type=int)
    page.add_argument(
        "--season-type", choices=pages.SEASON_TYPES, default=pages.SEASON_TYPES[0]
    )
    command(_scoreboard, shown).add_argument("day", nargs="?", type=date.fromisoformat)
    report = command(_report, dated, shown)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument("--out", help="a folder that does not exist yet")
    report.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    stream = command(_stream)
    stream.add_argument(
        "name", choices=STREAMS, metavar="name", help=", ".join(STREAMS)
    )
    stream.add_argument(
        "--source",
        help="the folder or store to follow; default: the home's landing or staging",
    )
    stream.add_argument(
        "--interval", help="how often to look for new files, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    show = command(_show, stored, shown)
    show.add_argument("table", nargs="?")
    command(_compact, stored)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("boxmart").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    if not (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        spark.sparkContext.setCheckpointDir(f"{args.home}/scratch")
    return args.run(Home(spark, args.home), args) or 0
