SELECT game_id, player_id, season, pts, true_shooting_pct,
       100 * cume_dist() OVER (PARTITION BY season ORDER BY pts) AS pts_percentile,
       if(true_shooting_pct IS NULL, NULL, 100 * cume_dist() OVER shooting) AS ts_percentile
FROM {{seasonal_player_facts}}
WINDOW shooting AS (PARTITION BY season, true_shooting_pct IS NULL ORDER BY true_shooting_pct)
