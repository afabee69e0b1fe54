WITH written AS (
    SELECT asked.season, asked.team_id, count(DISTINCT player_id || '|' || kept.team_id) AS keys
    FROM {{accepted_responses}} AS asked LEFT JOIN {{parse_rosters}} AS kept USING (fetch_id)
    WHERE source = 'roster' GROUP BY ALL
),
squads AS (SELECT season, team_id, count(*) AS players FROM {{load_rosters}} GROUP BY ALL)
SELECT season, team_id, conference, division, if(keys IS NULL, 'failed', 'loaded') AS outcome,
       coalesce(keys, 0) AS rows_written, coalesce(players, 0) AS roster_rows
FROM {{load_teams}}
SEMI JOIN {{parse_standings}} USING (season, team_id)
LEFT JOIN written USING (season, team_id)
LEFT JOIN squads USING (season, team_id)
