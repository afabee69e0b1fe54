SELECT kind, table_name, column_name, sum(row_count)::BIGINT AS row_count
FROM (
    SELECT 'primary_key' AS kind, * FROM {{pk_violations}} WHERE NOT starts_with(table_name, 'stg_')
    UNION ALL BY NAME SELECT 'foreign_key' AS kind, * FROM {{fk_violations}}
    UNION ALL BY NAME SELECT 'never_null' AS kind, * FROM {{null_violations}}
    UNION ALL BY NAME SELECT 'distinct_teams' AS kind, 'dim_games' AS table_name, 1 AS row_count
    FROM {{dim_games}} WHERE home_team_id = away_team_id
)
GROUP BY ALL
