SELECT game_id, team_id, opponent_id, game_date, season_type, is_home, won, pts, opp_pts, possessions, pace,
       off_rating, def_rating, net_rating, true_shooting_pct
FROM {{fact_team_game_stats}}
