WITH old_games AS {{dim_games}},
old_rows AS (WITH games AS (FROM old_games) FROM {{star_rows}}),
loaded_sides AS {{load_games}}, loaded_lines AS {{load_box_scores}},
loaded_teams AS {{load_teams}}, loaded_players AS {{load_rosters}},
new_rows AS (
    WITH stg_games AS (FROM loaded_sides), stg_player_box AS (FROM loaded_lines),
    stg_teams AS (FROM loaded_teams), stg_players AS (FROM loaded_players),
    new_games AS {{dim_games}},
    games AS (FROM new_games UNION ALL FROM old_games ANTI JOIN new_games USING (game_id))
    FROM {{star_rows}}
),
compared AS (
    SELECT table_name, id, old_rows.content AS was, new_rows.content AS now
    FROM old_rows FULL JOIN new_rows USING (table_name, id)
)
SELECT table_name, count(id) FILTER (was IS NULL) AS inserted, count(id) FILTER (was <> now) AS updated,
       count(id) FILTER (was = now) AS unchanged, count(id) FILTER (now IS NULL) AS retained,
       count(id) AS row_count
FROM (SELECT table_name FROM {{build_warehouse}}) LEFT JOIN compared USING (table_name) GROUP BY table_name
