SELECT team_id, season_type, game_id, opponent_id, game_date, opponent, if(is_home, 'Home', 'Away') AS venue,
       CASE won WHEN true THEN 'W' WHEN false THEN 'L' END AS result, pts || '–' || opp_pts AS score,
       off_rating, def_rating, net_rating, pace
FROM {{named_team_facts}}
