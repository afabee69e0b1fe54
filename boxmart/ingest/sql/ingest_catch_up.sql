WITH lists AS (FROM game_list_payloads WHERE season = '2025-26' AND fetched_at < '2026-04-10 00:00:00+00'),
boxes AS (FROM box_score_payloads WHERE fetched_at < '2026-04-10 00:00:00+00'),
skipped AS (FROM stg_player_box)
SELECT game_id, '2025-26' AS season, * EXCLUDE (game_id) FROM {{game_outcomes}}
