SELECT team_id, season_type, count(*) AS games, count(*) FILTER (won) AS wins,
       count(*) FILTER (NOT won) AS losses, 100 * wins / games AS win_pct, avg(pts) AS ppg,
       avg(opp_pts) AS opp_ppg, avg(COLUMNS('_rating$')), avg(pace) AS pace, avg(true_shooting_pct) AS ts_pct
FROM {{fact_team_game_stats}} GROUP BY team_id, season_type
