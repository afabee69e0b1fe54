WITH sides AS (
    SELECT fetch_id, game_id, unnest(['home', 'away']) AS side,
           unnest(json_extract(game, ['$.homeTeam', '$.awayTeam'])) AS team
    FROM {{accepted_responses}} WHERE source = 'box_score'
),
figures AS (
    SELECT *, true AS is_total, json_extract_string(team, '$.statistics.points') AS text FROM sides
    UNION ALL SELECT *, false, unnest(json_extract_string(team, '$.players[*].statistics.points')) FROM sides
),
numbers AS (
    SELECT *, try_cast(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS DOUBLE) AS n,
           if(n = trunc(n), try_cast(n AS BIGINT), NULL) AS points
    FROM figures
)
SELECT fetch_id, side, game_id, coalesce(sum(points) FILTER (NOT is_total), 0)::BIGINT AS sum_of_players,
       max(points) FILTER (is_total) AS team_total, sum_of_players = team_total AS matches
FROM numbers GROUP BY fetch_id, side, game_id
