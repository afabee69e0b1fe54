SELECT team_id, opponent_id, season_type, count(*) AS games, count(*) FILTER (won) AS wins,
       count(*) FILTER (NOT won) AS losses, avg(pts) AS ppg, avg(opp_pts) AS opp_ppg,
       avg(net_rating) AS net_rating, last(game_id ORDER BY game_date, game_id) AS last_game_id,
       max(game_date) AS last_date, last(won ORDER BY game_date, game_id) AS last_won
FROM {{fact_team_game_stats}} GROUP BY ALL
