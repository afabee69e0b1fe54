SELECT game_id,
       count(*) FILTER (side_role = 'home') AS home_rows,
       count(*) FILTER (side_role = 'away') AS away_rows,
       count(*) FILTER (side_role IS NULL) AS unparsed_rows,
       CASE WHEN count(*) = 1 THEN 'one_row' WHEN unparsed_rows > 0 THEN 'unparsed_matchup'
            WHEN home_rows = 0 THEN 'no_home' ELSE 'no_away' END AS reason
FROM {{side_roles}} ANTI JOIN {{dim_games}} USING (game_id)
GROUP BY game_id
