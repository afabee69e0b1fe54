SELECT facts.*, abbreviation AS opponent
FROM {{fact_team_game_stats}} AS facts LEFT JOIN {{dim_teams}} AS teams ON teams.team_id = opponent_id
