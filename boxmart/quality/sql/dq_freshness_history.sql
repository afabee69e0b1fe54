SELECT run_date, game_date AS newest_game, run_date - game_date AS age_days,
       if(age_days > 3, 1, 0)::BIGINT AS violations,
       if(month(run_date) BETWEEN 6 AND 10, 'warning', 'error') AS severity
FROM (SELECT unnest(generate_series(DATE '2023-09-01', DATE '2026-04-10', INTERVAL 1 DAY))::DATE AS run_date)
ASOF LEFT JOIN (SELECT DISTINCT game_date FROM {{dim_games}}) ON run_date >= game_date
