SELECT source, fetch_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN missing IS NOT NULL THEN 'missing_fields'
            WHEN NOT sound THEN 'bad_values' ELSE 'accepted' END AS status,
       missing, if(status = 'accepted', coalesce(kept, 0), NULL) AS kept_rows
FROM {{landed_responses}}
LEFT JOIN (
    SELECT source, fetch_id, string_agg(field, ',' ORDER BY field) AS missing
    FROM {{drifted_fields}} WHERE kind = 'missing' GROUP BY ALL
) USING (source, fetch_id)
LEFT JOIN (
    SELECT source, fetch_id, count(*) AS kept, bool_and(sound) AS sound FROM {{kept_records}} GROUP BY ALL
) USING (source, fetch_id)
