SELECT if(count(*) < 5, 'team_game_below_five_players', 'team_game_thin_roster_recent') AS check_name,
       game_id, team_id, game_date, count(*) AS players
FROM {{fact_player_game_stats}}
GROUP BY game_id, team_id, game_date
HAVING players < 5 OR players <= 7 AND game_date >= DATE '2026-04-10' - 7
