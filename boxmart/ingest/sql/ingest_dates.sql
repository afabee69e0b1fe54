WITH lists AS (FROM game_list_payloads WHERE game_date IS NOT NULL),
boxes AS (FROM box_score_payloads),
skipped AS (FROM stg_player_box WHERE false)
FROM {{game_outcomes}}
