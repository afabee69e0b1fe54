-- The team facts whose game has a season.
SELECT facts.*, season
FROM {{fact_team_game_stats}} AS facts JOIN {{dim_games}} USING (game_id) WHERE season IS NOT NULL
