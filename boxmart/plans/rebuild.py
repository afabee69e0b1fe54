"""Jobs that update and validate the warehouse. Either can run standalone as a fallback for the nightly job."""

import logging
from datetime import date

from pyspark.sql import Row

from boxmart.quality import constraints
from boxmart.quality.report import Verdict
from boxmart.sources.store import Store
from boxmart.warehouse import jobs

log = logging.getLogger(__name__)


def build_and_audit(staging: Store, warehouse: Store) -> list[Row]:
    """Build the warehouse from scratch, then log and return one row per violated constraint.

    Invalid rows are kept, so that one unfinished game does not block all the others.
    """
    jobs.build(staging, warehouse)
    violations = constraints.summary(warehouse).collect()
    for kind, table, column, row_count in violations:
        log.warning(
            "%s: %d rows break %s%s",
            table,
            row_count,
            kind,
            f" on {column}" if column else "",
        )
    return violations


def refresh_and_check(staging: Store, warehouse: Store, run_date: date) -> Verdict:
    """Upsert staging into the warehouse, then run quality checks. A failed check does not roll back the refresh."""
    for result in jobs.refresh(staging, warehouse):
        log.info(
            "%s: %d rows inserted, %d updated",
            result.table.name,
            result.inserted,
            result.updated,
        )
    return Verdict.on(warehouse, staging, run_date)
