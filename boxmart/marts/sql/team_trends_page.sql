WITH splits AS {{team_home_away}},
newest AS (
    SELECT team_id, season_type, last(roll_net ORDER BY game_no) AS latest_roll_net
    FROM {{team_game_log}} GROUP BY ALL
)
SELECT team_id, season_type, full_name, abbreviation, conference, division,
       overall.wins || '–' || losses AS record, overall.win_pct, overall.net_rating, overall.off_rating,
       overall.def_rating, pace, latest_roll_net, home.win_pct AS home_win_pct, away.win_pct AS away_win_pct,
       home.net_rating AS home_net_rating, away.net_rating AS away_net_rating
FROM {{team_summary}} AS overall
JOIN {{dim_teams}} USING (team_id)
JOIN newest USING (team_id, season_type)
LEFT JOIN (FROM splits WHERE venue = 'Home') AS home USING (team_id, season_type)
LEFT JOIN (FROM splits WHERE venue = 'Away') AS away USING (team_id, season_type)
WHERE season_type IN ('regular', 'playoffs', 'playin')
