SELECT date_trunc('month', game_date)::DATE AS month, season_type, count(DISTINCT game_id) AS games,
       count(DISTINCT team_id) AS teams, avg(pts) AS ppg, avg(pace) AS pace, avg(off_rating) AS off_rating,
       avg(true_shooting_pct) AS ts_pct,
       CASE WHEN sum(fga) FILTER (fg3a IS NOT NULL) > 0
            THEN sum(fg3a) FILTER (fga IS NOT NULL) / sum(fga) FILTER (fg3a IS NOT NULL) END AS three_share,
       100 * avg(won::INT) FILTER (is_home) AS home_win_pct
FROM {{fact_team_game_stats}} GROUP BY ALL
