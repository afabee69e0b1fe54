-- Per readable response, the mapped fields that it lacks and the unmapped ones that it has.
WITH responses AS (FROM {{landed_responses}} WHERE readable AND (source <> 'box_score' OR len(players) > 0)),
present AS (
    SELECT source, fetch_id, unnest(headers) AS field FROM responses WHERE source <> 'box_score'
    UNION SELECT source, fetch_id, field FROM {{delivered_values}}
),
expected AS (SELECT source, fetch_id, field FROM responses JOIN {{mapped_fields}} USING (source))
SELECT *, 'missing' AS kind FROM (FROM expected EXCEPT FROM present)
UNION ALL
SELECT *, 'extra' FROM (FROM present EXCEPT FROM expected) WHERE field IS NOT NULL
