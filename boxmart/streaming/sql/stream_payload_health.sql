SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (kept_rows > 0) AS loaded, count(*) FILTER (kept_rows = 0) AS empty,
       count(*) FILTER (status = 'unreadable') AS unreadable,
       count(*) FILTER (status = 'missing_fields') AS missing_fields,
       count(*) FILTER (status = 'bad_values') AS bad_values, coalesce(sum(kept_rows), 0)::BIGINT AS lines
FROM {{landed_responses}} JOIN {{payload_validation}} USING (source, fetch_id)
WHERE source = 'box_score' GROUP BY ALL
