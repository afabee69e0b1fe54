-- The staged player lines after upserting a relation named incoming_lines.
SELECT * EXCLUDE (fetch_id)
FROM (FROM stg_player_box UNION ALL BY NAME SELECT * RENAME (fetched_at AS ingested_at) FROM incoming_lines)
QUALIFY row_number() OVER (
    PARTITION BY game_id, player_id ORDER BY fetch_id IS NULL, ingested_at DESC, fetch_id DESC
) = 1
