SELECT source, fetch_id, fetched_at, season, v
FROM {{accepted_responses}} JOIN {{kept_records}} USING (source, fetch_id)
