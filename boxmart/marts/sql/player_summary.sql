SELECT player_id, season_type, count(*) AS games, avg(COLUMNS('pg$|_pct$')), sum(COLUMNS('^fg'))::BIGINT
FROM (
    SELECT player_id, season_type, min AS mpg, pts AS ppg, reb AS rpg, ast AS apg, stl AS spg, blk AS bpg,
           turnovers AS topg, true_shooting_pct AS ts_pct, efg_pct, fgm, fga, fg3m, fg3a
    FROM {{fact_player_game_stats}}
)
GROUP BY player_id, season_type
