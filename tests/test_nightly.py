"""Compare two nightly runs with a DuckDB reference implementation built from each step's SQL spec."""

from datetime import date

from boxmart.functions.seasons import end_of_day
from boxmart.plans.queries import RUN_DATES, nightly_run
from boxmart.schemas import DIM_GAMES, PLAYER_FACTS, TEAM_FACTS, Table
from boxmart.specs import load_spec
from tests.tables import assert_same_rows, load_into_duckdb

SPEC_NAME_BY_TABLE = {
    DIM_GAMES: "dim_games",
    PLAYER_FACTS: "player_facts_of_games",
    TEAM_FACTS: "team_facts_of_games",
}


def _upsert(conn, table: Table) -> None:
    conn.execute(
        f"""CREATE OR REPLACE TABLE stored_{table.name} AS
            WITH games AS (FROM stored_dim_games), fresh AS ({load_spec(SPEC_NAME_BY_TABLE[table])})
            FROM fresh UNION ALL FROM stored_{table.name} ANTI JOIN fresh USING ({", ".join(table.key)})"""
    )


def _run_reference_nightly(conn, run_date: date) -> dict:
    def fetch_scalar(sql: str):
        return conn.execute(sql).fetchall()[0][0]

    cutoff_filter = f"fetched_at <= '{end_of_day(run_date)}'"
    steps = {
        "accepted": f"FROM ({load_spec('accepted_responses')}) WHERE {cutoff_filter}",
        "lists": "FROM accepted WHERE source = 'game_list' AND season = '2025-26'",
        "incoming_sides": f"FROM ({load_spec('parse_game_lists')}) SEMI JOIN lists USING (fetch_id)",
        "wanted": "SELECT DISTINCT game_id FROM incoming_sides ANTI JOIN stg_player_box USING (game_id)",
        "answers": "FROM accepted SEMI JOIN wanted USING (game_id) WHERE source = 'box_score'",
        "incoming_lines": f"FROM ({load_spec('parse_box_scores')}) SEMI JOIN answers USING (fetch_id)",
        "stg_games": load_spec("upserted_games"),
        "stg_player_box": load_spec("upserted_lines"),
    }
    for table_name, sql in steps.items():
        conn.execute(f"CREATE OR REPLACE TABLE {table_name} AS {sql}")

    failed_count = fetch_scalar(
        "SELECT count(*) FROM wanted ANTI JOIN answers USING (game_id)"
    )
    statuses = None
    if not failed_count and fetch_scalar("SELECT count(*) FROM lists"):
        checks_sql = load_spec("quality_verdicts")
        for table in SPEC_NAME_BY_TABLE:
            _upsert(conn, table)
        for table in reversed(SPEC_NAME_BY_TABLE):
            checks_sql = checks_sql.replace(
                load_spec(table.name), f"FROM stored_{table.name}"
            )
        statuses = fetch_scalar(f"SELECT list(status) FROM ({checks_sql})")
    return {
        "run_date": run_date,
        "season": "2025-26",
        "listed_games": fetch_scalar(
            "SELECT count(DISTINCT game_id) FROM incoming_sides"
        ),
        "loaded_games": fetch_scalar("SELECT count(DISTINCT game_id) FROM answers"),
        "failed_games": failed_count,
        "rebuilt": statuses is not None,
        "errors": statuses and statuses.count("FAIL"),
        "warnings": statuses and statuses.count("WARN"),
        "team_facts": fetch_scalar("SELECT count(*) FROM stored_fact_team_game_stats"),
        "player_facts": fetch_scalar(
            "SELECT count(*) FROM stored_fact_player_game_stats"
        ),
        "newest_game": fetch_scalar("SELECT max(game_date) FROM stored_dim_games"),
    }


def test_failed_run_then_successful_run_match_reference(spark, sample_dir):
    with load_into_duckdb(sample_dir) as conn:
        for table in SPEC_NAME_BY_TABLE:
            conn.execute(f"CREATE TABLE stored_{table.name} AS {load_spec(table.name)}")
        expected = [_run_reference_nightly(conn, run_date) for run_date in RUN_DATES]
    assert [run["rebuilt"] for run in expected] == [False, True]
    assert_same_rows(nightly_run(spark, sample_dir), expected)
