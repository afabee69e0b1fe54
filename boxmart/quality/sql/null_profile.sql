WITH played_lines AS (SELECT * EXCLUDE (commented) FROM {{commented_lines}} WHERE NOT commented),
filled AS (
    SELECT 'stg_games' AS source, count(*) AS n, count(COLUMNS(*)) FROM stg_games
    UNION ALL BY NAME SELECT 'stg_player_box' AS source, count(*) AS n, count(COLUMNS(*)) FROM stg_player_box
    UNION ALL BY NAME SELECT 'stg_teams' AS source, count(*) AS n, count(COLUMNS(*)) FROM stg_teams
    UNION ALL BY NAME SELECT 'stg_players' AS source, count(*) AS n, count(COLUMNS(*)) FROM stg_players
    UNION ALL BY NAME SELECT 'played_lines' AS source, count(*) AS n, count(COLUMNS(*)) FROM played_lines
)
SELECT source AS table_name, name AS column_name, n AS row_count, n - value AS null_count,
       null_count / nullif(n, 0) AS null_share
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (source, n)))
