-- The in-scope records that are the last of their key in a response, as a map from field to text.
WITH records AS (
    SELECT source, fetch_id, record_no, map(list(field), list(text)) AS v,
           bool_and(CASE
               WHEN text IS NULL THEN NOT required
               WHEN nested THEN false
               WHEN kind = 'text' THEN true
               WHEN kind = 'date' THEN try_cast(text AS DATE)::VARCHAR = text
               WHEN NOT regexp_full_match(text, '[-+.0-9eE]+') THEN false
               WHEN kind = 'double' THEN isfinite(try_cast(text AS DOUBLE))
               WHEN kind = 'int' THEN try_cast(text AS INT) = try_cast(text AS DOUBLE)
               ELSE try_cast(text AS BIGINT) = try_cast(text AS DOUBLE)
           END IS TRUE) AS fits
    FROM {{delivered_values}} JOIN {{mapped_fields}} USING (source, field) GROUP BY ALL
),
demands AS (SELECT source, list(field) AS needed FROM {{mapped_fields}} WHERE required GROUP BY ALL)
SELECT source, fetch_id, v, fits AND list_has_all(map_keys(v), needed) AS sound
FROM records JOIN demands USING (source)
WHERE source <> 'game_list' OR v['GAME_ID'][:3] IN {{covered_prefixes}}
QUALIFY record_no = max(record_no) OVER (
    PARTITION BY source, fetch_id, v['GAME_ID'], try_cast(coalesce(v['TEAM_ID'], v['TeamID']) AS BIGINT),
                 try_cast(coalesce(v['personId'], v['PLAYER_ID']) AS BIGINT)
)
