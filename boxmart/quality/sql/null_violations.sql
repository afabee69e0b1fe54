WITH games AS (SELECT game_id AS id, COLUMNS(*) IS NULL FROM {{dim_games}}),
lines AS (
    SELECT game_id AS id, COLUMNS(* EXCLUDE (min, plus_minus, true_shooting_pct, efg_pct)) IS NULL
    FROM {{fact_player_game_stats}}
),
sides AS (
    SELECT game_id AS id, COLUMNS('_id$|pts$|won|is_home|game_date|season_type') IS NULL
    FROM {{fact_team_game_stats}}
)
SELECT table_name, name AS column_name, id AS game_id, count(*) AS row_count
FROM (
    SELECT 'dim_games' AS table_name, * FROM (UNPIVOT games ON COLUMNS(* EXCLUDE (id)))
    UNION ALL SELECT 'fact_player_game_stats', * FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE (id)))
    UNION ALL SELECT 'fact_team_game_stats', * FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (id)))
)
WHERE value GROUP BY ALL
