WITH sides AS {{side_roles}},
homes AS (SELECT game_id, max(team_id) AS home_team_id FROM sides WHERE side_role = 'home' GROUP BY ALL),
aways AS (SELECT game_id, max(team_id) AS away_team_id FROM sides WHERE side_role = 'away' GROUP BY ALL),
dates AS (SELECT game_id, max(game_date) AS game_date FROM sides GROUP BY ALL),
years AS (
    SELECT game_id, max(right(season_id, 4))::INT AS first_year
    FROM sides WHERE regexp_full_match(season_id, '[0-9]{5}') GROUP BY ALL
)
SELECT game_id, game_date, printf('%d-%02d', first_year, (first_year + 1) % 100) AS season,
       coalesce(game_type, 'unknown') AS season_type, home_team_id, away_team_id
FROM dates JOIN homes USING (game_id) JOIN aways USING (game_id) LEFT JOIN years USING (game_id)
LEFT JOIN (FROM {{game_types}} WHERE in_scope) ON prefix = game_id[:3]
