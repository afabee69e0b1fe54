SELECT game_id, team_id, team_abbreviation, matchup, contains(matchup, ' vs. ') AS naive_is_home,
       team_abbreviation = home AS is_home
FROM {{matchup_sides}} WHERE naive_is_home <> is_home
