SELECT player_id, season_type, if(is_home, 'Home', 'Away') AS venue, count(*) AS games, avg(pts) AS ppg,
       avg(reb) AS rpg, avg(ast) AS apg, avg(true_shooting_pct) AS ts_pct
FROM {{fact_player_game_stats}} GROUP BY ALL
