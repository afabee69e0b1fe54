-- Loading the landed rows in relations named lists and boxes, but no box score of a game in skipped.
WITH incoming_sides AS (FROM {{parse_game_lists}} SEMI JOIN lists USING (fetch_id)),
listed AS (SELECT DISTINCT game_id FROM incoming_sides),
answers AS (
    SELECT fetch_id, game_id AS asked_for
    FROM {{accepted_responses}}
    SEMI JOIN boxes USING (fetch_id) SEMI JOIN listed USING (game_id) ANTI JOIN skipped USING (game_id)
    WHERE source = 'box_score'
),
incoming_lines AS (FROM {{parse_box_scores}} SEMI JOIN answers USING (fetch_id)),
written AS (
    SELECT asked_for AS game_id, count(DISTINCT incoming_lines.game_id || '|' || player_id) AS keys
    FROM answers LEFT JOIN incoming_lines USING (fetch_id) GROUP BY asked_for
),
sides AS (SELECT game_id, count(*) AS n, sum(pts)::BIGINT AS team_pts FROM {{upserted_games}} GROUP BY ALL),
lines AS (SELECT game_id, count(*) AS n, sum(pts)::BIGINT AS player_pts FROM {{upserted_lines}} GROUP BY ALL)
SELECT game_id,
       CASE WHEN game_id IN (SELECT game_id FROM skipped) THEN 'skipped'
            WHEN keys IS NULL THEN 'failed' ELSE 'loaded' END AS outcome,
       coalesce(keys, 0) AS rows_written, sides.n AS team_rows, coalesce(lines.n, 0) AS player_rows,
       team_pts, player_pts
FROM listed JOIN sides USING (game_id) LEFT JOIN lines USING (game_id) LEFT JOIN written USING (game_id)
