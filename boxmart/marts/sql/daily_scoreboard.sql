WITH teams AS {{dim_teams}},
best AS (
    FROM {{fact_player_game_stats}}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pts DESC, player_id) = 1
)
SELECT games.game_id, games.game_date, games.season_type, hosts.abbreviation AS home,
       guests.abbreviation AS away, home_side.pts AS home_pts, away_side.pts AS away_pts,
       best.player_id AS top_scorer_id, player_name AS top_scorer, best.pts AS top_pts
FROM {{dim_games}} AS games
JOIN teams AS hosts ON hosts.team_id = home_team_id
JOIN teams AS guests ON guests.team_id = away_team_id
JOIN stg_games AS home_side ON home_side.game_id = games.game_id AND home_side.team_id = home_team_id
JOIN stg_games AS away_side ON away_side.game_id = games.game_id AND away_side.team_id = away_team_id
LEFT JOIN best ON best.game_id = games.game_id
LEFT JOIN {{dim_players}} AS players ON players.player_id = best.player_id
