WITH listed AS (SELECT game_id, min(ingested_at) AS listed_at FROM stg_games GROUP BY ALL),
boxed AS (SELECT game_id, min(ingested_at) AS boxed_at FROM stg_player_box GROUP BY ALL),
loads AS (SELECT ingested_at FROM stg_games UNION ALL SELECT ingested_at FROM stg_player_box)
SELECT game_id, listed_at, boxed_at, if(boxed_at IS NULL, 'missing', 'late') AS alert
FROM listed LEFT JOIN boxed USING (game_id)
WHERE game_id[:3] IN {{covered_prefixes}}
  AND coalesce(boxed_at, (SELECT max(ingested_at) FROM loads)) > listed_at + INTERVAL 72 HOUR
