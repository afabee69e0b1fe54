SELECT team_id, season_type, if(is_home, 'Home', 'Away') AS venue, count(*) AS games,
       count(*) FILTER (won) AS wins, 100 * wins / games AS win_pct, avg(pts) AS ppg, avg(COLUMNS('_rating$'))
FROM {{fact_team_game_stats}} GROUP BY team_id, season_type, venue
