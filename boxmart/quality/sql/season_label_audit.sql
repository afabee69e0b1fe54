WITH labelled AS (
    SELECT *, if(regexp_full_match(season_id, '[0-9]{5}'), try_cast(season_id[2:] AS INT), NULL) AS id_year,
           year(game_date - INTERVAL 9 MONTH) AS date_year,
           coalesce(printf('%d-%02d', id_year, (id_year + 1) % 100), 'invalid') AS id_season,
           printf('%d-%02d', date_year, (date_year + 1) % 100) AS date_season
    FROM stg_games
)
SELECT id_season, date_season, id_season = date_season AS agrees, count(*) AS team_rows,
       count(DISTINCT game_id) AS games, min(game_date) AS first_date, max(game_date) AS last_date
FROM labelled GROUP BY ALL
