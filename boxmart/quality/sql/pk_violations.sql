SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stg_games' AS table_name, concat_ws('|', game_id, team_id) AS key_value FROM stg_games
    UNION ALL SELECT 'stg_player_box', concat_ws('|', game_id, player_id) FROM stg_player_box
    UNION ALL SELECT 'stg_teams', concat_ws('|', team_id, season) FROM stg_teams
    UNION ALL SELECT 'stg_players', concat_ws('|', player_id, team_id, season) FROM stg_players
    UNION ALL SELECT 'dim_teams', team_id::VARCHAR FROM {{dim_teams}}
    UNION ALL SELECT 'dim_games', game_id FROM {{dim_games}}
    UNION ALL SELECT 'dim_players', player_id::VARCHAR FROM {{dim_players}}
    UNION ALL SELECT 'fact_player_game_stats', game_id || '|' || player_id FROM {{fact_player_game_stats}}
    UNION ALL SELECT 'fact_team_game_stats', game_id || '|' || team_id FROM {{fact_team_game_stats}}
)
GROUP BY table_name, key_value HAVING row_count > 1
