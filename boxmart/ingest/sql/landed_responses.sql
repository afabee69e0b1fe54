-- Each response once, with its body as JSON and whether that has the shape of its source.
WITH landed AS (
    SELECT 'game_list' AS source, * FROM game_list_payloads
    UNION BY NAME SELECT 'box_score' AS source, * FROM box_score_payloads
    UNION BY NAME SELECT 'standings' AS source, * FROM standings_payloads
    UNION BY NAME SELECT 'roster' AS source, * FROM roster_payloads
),
parsed AS (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document,
           json_extract(document, '$.resultSets[0]') AS result_set,
           json_extract_string(result_set, '$.headers[*]') AS headers,
           json_extract(result_set, '$.rowSet[*]') AS entries,
           json_extract(document, '$.boxScoreTraditional') AS game,
           json_extract(game, '$.homeTeam.players[*]') || json_extract(game, '$.awayTeam.players[*]')
               AS players
    FROM landed
)
SELECT *,
       CASE WHEN source = 'box_score'
            THEN json_type(game, ['$.homeTeam.players', '$.awayTeam.players']) = ['ARRAY', 'ARRAY']
                 AND len([p FOR p IN players IF json_type(p) IS DISTINCT FROM 'OBJECT']) = 0
            ELSE json_type(result_set, ['$.headers', '$.rowSet']) = ['ARRAY', 'ARRAY']
                 AND len([e FOR e IN entries IF json_type(e) IS DISTINCT FROM 'ARRAY']) = 0
                 AND len([e FOR e IN entries IF json_array_length(e) <> len(headers)]) = 0
       END IS TRUE AS readable
FROM parsed
