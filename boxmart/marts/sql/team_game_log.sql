SELECT team_id, season_type, game_id, opponent_id, game_date, opponent, is_home, won, pts, opp_pts,
       off_rating, def_rating, net_rating, pace, true_shooting_pct, count(*) OVER so_far AS game_no,
       if(count(*) OVER ten = 10, avg(net_rating) OVER ten, NULL) AS roll_net,
       if(count(*) OVER ten = 10, avg(off_rating) OVER ten, NULL) AS roll_off,
       if(count(*) OVER ten = 10, avg(def_rating) OVER ten, NULL) AS roll_def,
       if(count(*) OVER ten = 10, avg(pace) OVER ten, NULL) AS roll_pace,
       avg(if(won, 100, 0)) OVER so_far AS win_pct
FROM {{named_team_facts}}
WINDOW so_far AS (PARTITION BY team_id, season_type ORDER BY game_date, game_id, opponent_id),
       ten AS (so_far ROWS 9 PRECEDING)
