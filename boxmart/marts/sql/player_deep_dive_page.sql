WITH splits AS {{player_home_away}},
newest AS (
    SELECT player_id, season_type, last(roll_pts ORDER BY game_no) AS latest_roll_pts,
           last(roll_ts ORDER BY game_no) AS latest_roll_ts
    FROM {{player_game_log}} GROUP BY ALL
)
SELECT player_id, season_type, label, player_id IN (SELECT player_id FROM {{leading_scorer}}) AS is_default,
       overall.games, mpg, overall.ppg, overall.rpg, overall.apg, overall.ts_pct,
       latest_roll_pts, latest_roll_ts, home.ppg AS home_ppg, away.ppg AS away_ppg,
       100 * home.ts_pct AS home_ts_display, 100 * away.ts_pct AS away_ts_display
FROM {{player_summary}} AS overall
JOIN {{players_list}} USING (player_id)
JOIN newest USING (player_id, season_type)
LEFT JOIN (FROM splits WHERE venue = 'Home') AS home USING (player_id, season_type)
LEFT JOIN (FROM splits WHERE venue = 'Away') AS away USING (player_id, season_type)
WHERE season_type IN ('regular', 'playoffs', 'playin')
