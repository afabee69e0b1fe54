WITH lists AS (FROM game_list_payloads WHERE season IS NOT NULL),
boxes AS (FROM box_score_payloads),
skipped AS (FROM stg_player_box)
FROM {{game_outcomes}}
