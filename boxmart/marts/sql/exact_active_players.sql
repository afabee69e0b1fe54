-- The true numbers that the sketches estimate.
SELECT level, period, count(*) AS lines, count(DISTINCT player_id) AS players,
       count(DISTINCT team_id) AS teams, count(DISTINCT game_id) AS games
FROM (
    SELECT facts.*, unnest(['month', 'season', 'all']) AS level,
           unnest([strftime(facts.game_date, '%Y-%m'), coalesce(season, 'unknown'), 'all']) AS period
    FROM {{fact_player_game_stats}} AS facts JOIN {{dim_games}} USING (game_id)
)
GROUP BY ALL
