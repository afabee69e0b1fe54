-- The quality report of 2026-04-10, without the wording of its details.
WITH findings AS (
    SELECT check_name FROM {{dq_player_lines}}
    UNION ALL SELECT check_name FROM {{dq_team_ranges}}
    UNION ALL SELECT check_name FROM {{dq_rating_mirror}}
    UNION ALL SELECT check_name FROM {{dq_game_coverage}}
    UNION ALL SELECT check_name FROM {{dq_short_rosters}}
    UNION ALL SELECT 'warehouse_freshness' FROM {{dim_games}} HAVING DATE '2026-04-10' - max(game_date) > 3
),
checks AS (
    SELECT unnest([
        'player_points_reconcile', 'player_impossible_shooting', 'player_minutes_range',
        'dnp_leaked_into_facts', 'player_ts_pct_range', 'team_pace_range', 'team_rating_range',
        'team_off_def_mirror', 'team_rows_per_game', 'staging_not_transformed',
        'team_game_below_five_players', 'team_game_thin_roster_recent', 'warehouse_freshness'
    ]) AS check_name
),
judged AS (
    SELECT check_name, if(check_name = 'team_game_thin_roster_recent', 'warning', 'error') AS severity,
           count(findings.check_name) AS violations,
           CASE WHEN violations = 0 THEN 'PASS' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
    FROM checks LEFT JOIN findings USING (check_name) GROUP BY check_name
)
SELECT *, max((status = 'FAIL')::INT) OVER () AS exit_code,
       max((status <> 'PASS')::INT) OVER () AS strict_exit_code
FROM judged
