WITH old_games AS {{dim_games}}, old_facts AS {{fact_player_game_stats}},
loaded_sides AS {{load_games}}, loaded_lines AS {{load_box_scores}},
new_facts AS (
    WITH stg_games AS (FROM loaded_sides), stg_player_box AS (FROM loaded_lines),
    new_games AS {{dim_games}},
    games AS (FROM new_games UNION ALL FROM old_games ANTI JOIN new_games USING (game_id))
    FROM {{player_facts_of_games}}
)
SELECT game_id, player_id, team_id, min, pts, reb, ast, true_shooting_pct, game_date, is_home, row_state
FROM (
    SELECT *, 'inserted' AS row_state FROM new_facts ANTI JOIN old_facts USING (game_id, player_id)
    UNION ALL SELECT *, 'retained' FROM old_facts ANTI JOIN new_facts USING (game_id, player_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM new_facts INTERSECT FROM old_facts)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM new_facts EXCEPT FROM old_facts) SEMI JOIN old_facts USING (game_id, player_id)
)
