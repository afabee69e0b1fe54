-- The staged games after upserting a relation named incoming_sides.
SELECT * EXCLUDE (fetch_id)
FROM (FROM stg_games UNION ALL BY NAME SELECT * RENAME (fetched_at AS ingested_at) FROM incoming_sides)
QUALIFY row_number() OVER (
    PARTITION BY game_id, team_id ORDER BY fetch_id IS NULL, ingested_at DESC, fetch_id DESC
) = 1
