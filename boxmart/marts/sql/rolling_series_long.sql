SELECT 'team' AS entity, team_id AS entity_id, season_type, game_no, game_date,
       unnest(['Offensive rating', 'Defensive rating']) AS series, unnest([roll_off, roll_def]) AS value
FROM {{team_game_log}}
UNION ALL
SELECT 'player', player_id, season_type, game_no, game_date,
       unnest(['Rebounds', 'Assists']), unnest([roll_reb, roll_ast])
FROM {{player_game_log}}
