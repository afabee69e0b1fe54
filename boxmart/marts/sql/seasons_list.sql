SELECT season, row_number() OVER (ORDER BY season DESC) AS list_no, count(*) AS games,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM {{dim_games}} WHERE season IS NOT NULL GROUP BY season
