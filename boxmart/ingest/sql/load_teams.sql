SELECT * EXCLUDE (fetch_id)
FROM (FROM stg_teams UNION ALL BY NAME SELECT * RENAME (fetched_at AS ingested_at) FROM {{parse_standings}})
QUALIFY row_number() OVER (
    PARTITION BY team_id, season ORDER BY fetch_id IS NULL, ingested_at DESC, fetch_id DESC
) = 1
