WITH pairs AS (
    SELECT game_id, player_id, to_json(staged) AS was, to_json(loaded) AS now, staged.minutes AS old_minutes,
           loaded.minutes AS new_minutes, loaded.pts::BIGINT - staged.pts AS pts_change
    FROM (SELECT * EXCLUDE (ingested_at) FROM stg_player_box) AS staged
    JOIN (SELECT * EXCLUDE (ingested_at) FROM {{load_box_scores}}) AS loaded USING (game_id, player_id)
    WHERE staged IS DISTINCT FROM loaded
)
SELECT game_id, player_id,
       array_to_string(
           [c FOR c IN list_sort(json_keys(was))
            IF json_extract_string(was, c) IS DISTINCT FROM json_extract_string(now, c)],
           ','
       ) AS changed,
       old_minutes, new_minutes, pts_change
FROM pairs
