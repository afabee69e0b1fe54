"""The nightly job: run catch-up ingestion, refresh the warehouse if the load succeeded, then run quality checks."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from boxmart.functions.columns import alias_columns
from boxmart.functions.seasons import season_for_date, today
from boxmart.ingest.jobs import IngestResult, catch_up
from boxmart.plans.rebuild import refresh_and_check
from boxmart.quality.report import Verdict
from boxmart.schemas import DIM_GAMES, PLAYER_FACTS, TEAM_FACTS, Table
from boxmart.sources.folder import TableSource
from boxmart.sources.store import Store

NIGHTS = Table(
    "nights",
    "run_date date, season string, listed_games bigint, loaded_games bigint, failed_games bigint, "
    "rebuilt boolean, errors bigint, warnings bigint, team_facts bigint, player_facts bigint, "
    "newest_game date",
    key=("run_date",),
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyResult:
    """The result of a nightly run.

    ``games`` counts the listed games by outcome. ``verdict`` is None if the warehouse refresh was skipped.
    """

    run_date: date
    ingested: IngestResult
    games: Counter[str]
    verdict: Verdict | None

    def exit_code(self, strict: bool = False) -> int:
        """Return 1 if the load failed, logging any failed games; otherwise return the quality report's exit code."""
        if self.games["failed"]:
            return self.ingested.exit_code()
        return self.verdict.exit_code(strict) if self.verdict else 1


def run_nightly(
    landing: TableSource, staging: Store, warehouse: Store, run_date: date | None = None
) -> NightlyResult:
    """Run the nightly job for ``run_date`` (default: today). Reruns are idempotent, even after an interruption.

    If a game fails to load or there is no game list, staging keeps what was loaded and the warehouse is left
    unchanged: yesterday's complete data is better than today's partial data.
    """
    run_date = run_date or today()
    return finish_nightly_run(
        catch_up(landing, staging, run_date), staging, warehouse, run_date
    )


def finish_nightly_run(
    ingest_result: IngestResult, staging: Store, warehouse: Store, run_date: date
) -> NightlyResult:
    """Refresh and check the warehouse if ingestion succeeded. These are the only steps that need the warehouse."""
    counts = Counter(dict(ingest_result.outcomes.groupBy("outcome").count().collect()))
    if counts["failed"] or not ingest_result.listings:
        log.error(
            "%s: not rebuilt; %d game lists, %d failed games",
            run_date,
            ingest_result.listings,
            counts["failed"],
        )
        return NightlyResult(run_date, ingest_result, counts, verdict=None)
    return NightlyResult(
        run_date, ingest_result, counts, refresh_and_check(staging, warehouse, run_date)
    )


def build_nightly_report(result: NightlyResult, warehouse: TableSource) -> DataFrame:
    """Build a one-row summary of the nightly run and the current state of the warehouse."""
    run_metrics = {
        "run_date": result.run_date,
        "season": season_for_date(result.run_date),
        "listed_games": result.games.total(),
        "loaded_games": result.games["loaded"],
        "failed_games": result.games["failed"],
        "rebuilt": result.verdict is not None,
        "errors": result.verdict and result.verdict.errors,
        "warnings": result.verdict and result.verdict.warnings,
    }
    report_cols = {name: lit(value) for name, value in run_metrics.items()} | {
        "team_facts": warehouse.read(TEAM_FACTS).select(count("*")).scalar(),
        "player_facts": warehouse.read(PLAYER_FACTS).select(count("*")).scalar(),
    }
    latest_game_date = warehouse.read(DIM_GAMES).select(
        *alias_columns(newest_game=F.max("game_date"))
    )
    return NIGHTS.conform(latest_game_date.withColumns(report_cols))
