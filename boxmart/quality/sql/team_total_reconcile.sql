SELECT game_id, team_id, coalesce(lines, 0) AS player_rows, player_pts, player_reb, player_ast,
       pts AS team_pts, reb AS team_reb, ast AS team_ast,
       CASE WHEN matchup IS NULL THEN 'no_team_row' WHEN lines IS NULL THEN 'no_players'
            WHEN pts::BIGINT + reb + ast IS NULL THEN 'unknown'
            WHEN [pts, reb, ast] = [player_pts, player_reb, player_ast] THEN 'match'
            ELSE 'mismatch' END AS status
FROM stg_games
FULL JOIN (
    SELECT game_id, team_id, count(*) AS lines, sum(pts)::BIGINT AS player_pts,
           sum(reb)::BIGINT AS player_reb, sum(ast)::BIGINT AS player_ast
    FROM stg_player_box GROUP BY ALL
) USING (game_id, team_id)
