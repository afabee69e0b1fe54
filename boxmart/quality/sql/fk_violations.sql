WITH teams AS {{dim_teams}}, games AS {{dim_games}}, players AS {{dim_players}},
lines AS {{fact_player_game_stats}}, sides AS {{fact_team_game_stats}},
to_teams(table_name, column_name, id) AS (
    SELECT 'dim_games', 'home_team_id', home_team_id FROM games
    UNION ALL SELECT 'dim_games', 'away_team_id', away_team_id FROM games
    UNION ALL SELECT 'dim_players', 'team_id', team_id FROM players
    UNION ALL SELECT 'fact_player_game_stats', 'team_id', team_id FROM lines
    UNION ALL SELECT 'fact_team_game_stats', 'team_id', team_id FROM sides
    UNION ALL SELECT 'fact_team_game_stats', 'opponent_id', opponent_id FROM sides
),
to_games(table_name, column_name, id) AS (
    SELECT 'fact_player_game_stats', 'game_id', game_id FROM lines
    UNION ALL SELECT 'fact_team_game_stats', 'game_id', game_id FROM sides
),
to_players(table_name, column_name, id) AS (
    SELECT 'fact_player_game_stats', 'player_id', player_id FROM lines
)
SELECT table_name, column_name, id AS missing_value, count(*) AS row_count
FROM (
    SELECT * REPLACE (id::VARCHAR AS id) FROM to_teams WHERE id NOT IN (SELECT team_id FROM teams)
    UNION ALL FROM to_games WHERE id NOT IN (SELECT game_id FROM games)
    UNION ALL
    SELECT * REPLACE (id::VARCHAR AS id) FROM to_players WHERE id NOT IN (SELECT player_id FROM players)
)
GROUP BY ALL
