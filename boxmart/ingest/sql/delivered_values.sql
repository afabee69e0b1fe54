-- A row per field of each record of a readable response, with its value as cleaned text and whether it is nested.
WITH responses AS (FROM {{landed_responses}} WHERE readable),
entries AS (
    SELECT source, fetch_id, headers, unnest(entries) AS entry, generate_subscripts(entries, 1) AS record_no
    FROM responses WHERE source <> 'box_score'
),
players AS (
    SELECT fetch_id, unnest(players) AS player, generate_subscripts(players, 1) AS record_no,
           json_array_length(game, '$.homeTeam.players') AS home_players
    FROM responses WHERE source = 'box_score'
),
own AS (
    SELECT fetch_id, record_no, unnest([player, json_extract(player, '$.statistics')]) AS holder FROM players
),
shared AS (
    SELECT fetch_id, is_home, field, json_extract(game, path) AS value
    FROM responses, (
        VALUES (true, 'gameId', '$.gameId'), (false, 'gameId', '$.gameId'),
               (true, 'teamId', '$.homeTeam.teamId'), (false, 'teamId', '$.awayTeam.teamId'),
               (true, 'teamTricode', '$.homeTeam.teamTricode'),
               (false, 'teamTricode', '$.awayTeam.teamTricode')
    ) AS paths(is_home, field, path)
    WHERE source = 'box_score' AND json_exists(game, path)
),
cells(source, fetch_id, record_no, field, value) AS (
    SELECT source, fetch_id, record_no, unnest(headers), unnest(json_extract(entry, '$[*]'))
    FROM entries
    UNION ALL
    SELECT 'box_score', fetch_id, record_no, unnest(json_keys(holder)),
           unnest(json_extract(holder, '$.*'))
    FROM own
    UNION ALL
    SELECT 'box_score', fetch_id, record_no, field, value
    FROM players JOIN shared USING (fetch_id) WHERE is_home = (record_no <= home_players)
)
SELECT * EXCLUDE (value), json_type(value) IN ('OBJECT', 'ARRAY') AS nested,
       nullif(regexp_replace(value ->> '$', '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS text
FROM cells WHERE field IS NOT NULL AND NOT (source = 'box_score' AND field = 'statistics')
