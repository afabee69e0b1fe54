SELECT facts.*, abbreviation AS opponent
FROM {{fact_player_game_stats}} AS facts
JOIN {{dim_games}} USING (game_id)
LEFT JOIN {{dim_teams}} AS teams ON teams.team_id = if(is_home, away_team_id, home_team_id)
