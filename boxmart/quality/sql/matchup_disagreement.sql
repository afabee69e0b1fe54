SELECT game_id, count(DISTINCT home) AS home_names, count(DISTINCT away) AS away_names,
       count(*) - count(home) AS unreadable_rows
FROM {{matchup_sides}} GROUP BY game_id HAVING greatest(home_names, away_names) > 1 OR unreadable_rows > 0
