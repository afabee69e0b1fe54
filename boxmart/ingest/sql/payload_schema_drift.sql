SELECT source, field, kind, count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{drifted_fields}} JOIN {{landed_responses}} USING (source, fetch_id) GROUP BY ALL
