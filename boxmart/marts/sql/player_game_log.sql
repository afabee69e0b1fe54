SELECT player_id, season_type, game_id, game_date, opponent, is_home, min, pts, reb, ast, stl, blk,
       fgm, fga, fg3m, fg3a, ftm, fta, turnovers, plus_minus, true_shooting_pct, efg_pct,
       count(*) OVER so_far AS game_no,
       if(count(*) OVER ten = 10, avg(pts) OVER ten, NULL) AS roll_pts,
       if(count(*) OVER ten = 10, avg(min) OVER ten, NULL) AS roll_min,
       if(count(*) OVER ten = 10, avg(reb) OVER ten, NULL) AS roll_reb,
       if(count(*) OVER ten = 10, avg(ast) OVER ten, NULL) AS roll_ast,
       if(count(*) OVER ten = 10, avg(true_shooting_pct) OVER ten, NULL) AS roll_ts
FROM {{named_player_facts}}
WINDOW so_far AS (PARTITION BY player_id, season_type ORDER BY game_date, game_id),
       ten AS (so_far ROWS 9 PRECEDING)
