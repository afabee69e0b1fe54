WITH counted AS (
    SELECT game_id, staged_rows, coalesce(fact_rows, 0) AS fact_rows
    FROM (SELECT game_id, count(*) AS staged_rows FROM stg_games GROUP BY ALL)
    LEFT JOIN (
        SELECT game_id, count(*) AS fact_rows FROM {{fact_team_game_stats}} GROUP BY ALL
    ) USING (game_id)
)
SELECT 'team_rows_per_game' AS check_name, *
FROM counted SEMI JOIN {{dim_games}} USING (game_id) WHERE fact_rows <> 2
UNION ALL
SELECT 'staging_not_transformed', * FROM counted WHERE fact_rows = 0 AND game_id[:3] IN {{covered_prefixes}}
