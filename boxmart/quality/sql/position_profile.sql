WITH slotted AS (
    SELECT player_id, regexp_replace(position, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
           if(stripped <> '', stripped, '(blank)') AS slot
    FROM stg_player_box
)
SELECT slot, count(*) AS lines, count(*) / (SELECT count(*) FROM slotted) AS share,
       count(DISTINCT player_id) AS players, count(DISTINCT player_id) FILTER (slots = 1) AS only_here
FROM slotted JOIN (SELECT player_id, count(DISTINCT slot) AS slots FROM slotted GROUP BY ALL) USING (player_id)
GROUP BY slot
