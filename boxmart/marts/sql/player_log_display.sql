SELECT player_id, season_type, game_id, game_date, opponent, if(is_home, 'Home', 'Away') AS venue,
       min, pts, reb, ast, fgm || '-' || fga AS fg, fg3m || '-' || fg3a AS threes,
       true_shooting_pct, plus_minus
FROM {{named_player_facts}}
