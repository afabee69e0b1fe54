WITH wanted AS (FROM roster_payloads SEMI JOIN {{parse_standings}} USING (team_id, season)),
incoming AS (FROM {{parse_rosters}} SEMI JOIN wanted USING (fetch_id))
SELECT * EXCLUDE (fetch_id)
FROM (FROM stg_players UNION ALL BY NAME SELECT * RENAME (fetched_at AS ingested_at) FROM incoming)
QUALIFY row_number() OVER (
    PARTITION BY player_id, team_id, season ORDER BY fetch_id IS NULL, ingested_at DESC, fetch_id DESC
) = 1
