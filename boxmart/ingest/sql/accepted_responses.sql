FROM {{landed_responses}} JOIN {{payload_validation}} USING (source, fetch_id) WHERE status = 'accepted'
