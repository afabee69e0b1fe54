SELECT game_id, game_date, printf('%d-%02d', first_year, (first_year + 1) % 100) AS season, team_rows
FROM (
    SELECT game_id, max(game_date) AS game_date, year(max(game_date) - INTERVAL 9 MONTH) AS first_year,
           count(*) AS team_rows
    FROM stg_games ANTI JOIN stg_player_box USING (game_id)
    WHERE game_id[:3] IN {{covered_prefixes}} GROUP BY game_id
)
