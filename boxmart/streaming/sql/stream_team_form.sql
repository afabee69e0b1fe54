SELECT team_id, season_type, game_no AS games, count(*) FILTER (won) OVER team AS wins, win_pct,
       game_id AS last_game_id, game_date AS last_date, roll_net, roll_off, roll_def, roll_pace
FROM {{team_game_log}}
WINDOW team AS (PARTITION BY team_id, season_type)
QUALIFY game_no = max(game_no) OVER team
