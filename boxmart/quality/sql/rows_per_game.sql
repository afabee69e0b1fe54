SELECT game_id, coalesce(sides, 0) AS team_rows, coalesce(lines, 0) AS player_rows,
       coalesce(squads, 0) AS box_teams, team_rows = 2 AND box_teams = 2 AS complete
FROM (SELECT game_id, count(*) AS sides FROM stg_games GROUP BY ALL)
FULL JOIN (
    SELECT game_id, count(*) AS lines, count(DISTINCT team_id) AS squads FROM stg_player_box GROUP BY ALL
) USING (game_id)
