"""A combined report of all 13 data quality checks, with exit codes. It never modifies or rebuilds a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    when,
    zip_with,
)

from boxmart.functions.columns import record
from boxmart.operators.joins import union_by_name
from boxmart.quality import checks
from boxmart.schemas import DIM_GAMES, TEAM_FACTS
from boxmart.sources.folder import TableSource


def _violation_aggregates(rules: Mapping[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in rules.items()]


def _count_violations(
    warehouse: TableSource, staging: TableSource, run_date: date
) -> DataFrame:
    """Return one row with each check's violation count and the ``newest_game`` date.

    The seven player fact checks share a single scan.
    """
    player_rules = checks.line_rules()
    stale_flag = checks.is_stale(F.max("game_date"), lit(run_date)).cast("bigint")
    count_dfs = [
        checks.aggregate_rosters(
            warehouse, *_violation_aggregates(player_rules)
        ).select(
            *(F.sum(name).alias(name) for name in player_rules),
            *_violation_aggregates(checks.roster_rules(run_date)),
        ),
        warehouse.read(TEAM_FACTS).select(*_violation_aggregates(checks.side_rules())),
        checks.count_rows_per_game(warehouse, staging).select(
            *_violation_aggregates(checks.game_rules())
        ),
        checks.unmirrored_ratings(warehouse).select(
            count("*").alias(checks.MIRROR_CHECK)
        ),
        warehouse.read(DIM_GAMES).select(
            stale_flag.alias(checks.FRESHNESS_CHECK),
            F.max("game_date").alias("newest_game"),
        ),
    ]
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in checks.CHECK_DETAILS
    ]
    return union_by_name(count_dfs).selectExpr(
        *total_exprs, "max(newest_game) AS newest_game"
    )


def report(warehouse: TableSource, staging: TableSource, run_date: date) -> DataFrame:
    """Return one row per check with its status ('PASS', 'WARN' or 'FAIL'), ordered by severity and name.

    ``exit_code`` is 1 on every row if any check fails. ``strict_exit_code`` is 1 if any check fails or warns.
    """

    def build_check_result(name: Column, violations: Column) -> Column:
        severity = checks.severity(name, lit(run_date))
        status = (
            when(violations == 0, "PASS")
            .when(severity == "error", "FAIL")
            .otherwise("WARN")
        )
        detail = map_from_arrays(check_names, array(*details.values()))[name]
        return record(
            severity=severity,
            check_name=name,
            violations=violations,
            status=status,
            detail=detail,
        )

    check_names = lit(list(checks.CHECK_DETAILS))
    details = {name: lit(text) for name, text in checks.CHECK_DETAILS.items()}
    details[checks.FRESHNESS_CHECK] = checks.freshness_detail(
        col("newest_game"), lit(run_date)
    )
    results = sort_array(
        zip_with(check_names, array(*checks.CHECK_DETAILS), build_check_result)
    )
    exit_codes = {
        "exit_code": exists("results", lambda result: result.status == "FAIL").cast(
            "int"
        ),
        "strict_exit_code": exists(
            "results", lambda result: result.status != "PASS"
        ).cast("int"),
    }
    return (
        _count_violations(warehouse, staging, run_date)
        .select(results.alias("results"))
        .withColumns(exit_codes)
        .select(inline("results"), *exit_codes)
        .select("check_name", "severity", "violations", "status", "detail", *exit_codes)
    )


@dataclass(frozen=True)
class Verdict:
    """The collected results of a data quality report, one row per check."""

    results: list[Row]

    @classmethod
    def on(
        cls, warehouse: TableSource, staging: TableSource, run_date: date
    ) -> Verdict:
        """Run the checks and collect the results."""
        return cls(report(warehouse, staging, run_date).collect())

    @property
    def errors(self) -> int:
        return sum(result.status == "FAIL" for result in self.results)

    @property
    def warnings(self) -> int:
        return sum(result.status == "WARN" for result in self.results)

    def exit_code(self, strict: bool = False) -> int:
        return self.results[0].strict_exit_code if strict else self.results[0].exit_code

    def __str__(self) -> str:
        return "\n".join(
            f"{result.status}  {result.check_name:<30}{result.violations:>12,}  {result.detail}"
            for result in self.results
        )
