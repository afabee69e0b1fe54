SELECT game_id, player_id, team_id, game_date, season_type, is_home, min, pts, reb, ast,
       true_shooting_pct, efg_pct
FROM {{fact_player_game_stats}}
