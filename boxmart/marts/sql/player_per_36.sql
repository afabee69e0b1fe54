SELECT player_id, season, season_type, count(*) AS games, sum(min) AS minutes,
       36 * sum(pts) / minutes AS pts_36, 36 * sum(reb) / minutes AS reb_36,
       36 * sum(ast) / minutes AS ast_36, 36 * sum(stl) / minutes AS stl_36,
       36 * sum(blk) / minutes AS blk_36, 36 * sum(turnovers) / minutes AS turnovers_36,
       if(sum(fga + 0.44 * fta) > 0, sum(pts) / (2 * sum(fga + 0.44 * fta))::DOUBLE, NULL) AS ts_pct,
       if(sum(fga) > 0, sum(fgm + fg3m / 2) / sum(fga), NULL) AS efg_pct
FROM {{seasonal_player_facts}} WHERE min > 0 GROUP BY player_id, season, season_type
