-- Every row that staging gives the five star tables, as text, with the facts against a relation named games.
SELECT 'dim_teams' AS table_name, team_id::VARCHAR AS id, to_json(t) AS content FROM {{dim_teams}} AS t
UNION ALL SELECT 'dim_games', game_id, to_json(t) FROM {{dim_games}} AS t
UNION ALL SELECT 'dim_players', player_id::VARCHAR, to_json(t) FROM {{dim_players}} AS t
UNION ALL
SELECT 'fact_player_game_stats', concat_ws('|', game_id, player_id), to_json(t)
FROM {{player_facts_of_games}} AS t
UNION ALL
SELECT 'fact_team_game_stats', concat_ws('|', game_id, team_id, opponent_id), to_json(t)
FROM {{team_facts_of_games}} AS t
