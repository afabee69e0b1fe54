SELECT *, if(fga + 0.44 * fta > 0, pts / (2 * (fga + 0.44 * fta))::DOUBLE, NULL) AS ts_pct
FROM (
    SELECT player_id, count(*) AS games, sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb,
           sum(ast)::BIGINT AS ast, sum(fga)::BIGINT AS fga, sum(fta)::BIGINT AS fta
    FROM {{load_box_scores}} WHERE minutes IS NOT NULL AND game_id[:3] IN {{covered_prefixes}} GROUP BY ALL
)
