SELECT coalesce(game_type, 'unknown_' || text[:3]) AS game_type, in_scope IS TRUE AS in_scope,
       count(*) AS records, count(DISTINCT text) AS games, count(DISTINCT fetch_id) AS responses
FROM {{delivered_values}}
SEMI JOIN {{accepted_responses}} USING (source, fetch_id)
LEFT JOIN {{game_types}} ON prefix = text[:3]
WHERE source = 'game_list' AND field = 'GAME_ID' AND text IS NOT NULL
GROUP BY ALL
