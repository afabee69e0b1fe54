WITH units AS (
    SELECT team_id, season, season_type,
           if(regexp_matches(position, '[^\pZ\t-\r\x85]'), 'starters', 'bench') AS unit,
           count(*) AS lines, count(DISTINCT player_id) AS players, sum(min) AS minutes,
           sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
    FROM {{seasonal_player_facts}}
    JOIN (SELECT game_id, player_id, position FROM stg_player_box) USING (game_id, player_id)
    GROUP BY ALL
)
SELECT *, if(sum(pts) OVER team > 0, pts / sum(pts) OVER team, NULL) AS pts_share
FROM units WINDOW team AS (PARTITION BY team_id, season, season_type)
