SELECT check_name, game_id, player_id, team_id, min, pts, fgm, fga, fg3m, fg3a, ftm, fta, true_shooting_pct
FROM (
    SELECT *,
           pts <> 2 * (fgm::BIGINT - fg3m) + 3 * fg3m::BIGINT + ftm AS player_points_reconcile,
           NOT (fg3m <= fgm AND fgm <= fga AND fg3m <= fg3a AND ftm <= fta) AS player_impossible_shooting,
           min NOT BETWEEN 0 AND 75 AS player_minutes_range,
           min IS NULL AS dnp_leaked_into_facts,
           true_shooting_pct NOT BETWEEN 0 AND 1.5 AS player_ts_pct_range
    FROM {{fact_player_game_stats}}
) UNPIVOT (
    broken FOR check_name IN (
        player_points_reconcile, player_impossible_shooting, player_minutes_range, dnp_leaked_into_facts,
        player_ts_pct_range
    )
)
WHERE broken
