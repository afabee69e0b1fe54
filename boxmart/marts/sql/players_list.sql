WITH scoring AS (
    SELECT player_id, count(*) AS games, avg(pts) AS ppg FROM {{fact_player_game_stats}} GROUP BY ALL
)
SELECT player_id, player_name, position, abbreviation AS team, games, ppg,
       player_name || ' · ' || coalesce(team, '—') || coalesce(' · ' || position, '') AS label
FROM {{dim_players}} JOIN scoring USING (player_id) LEFT JOIN {{dim_teams}} USING (team_id)
WHERE games >= 20
