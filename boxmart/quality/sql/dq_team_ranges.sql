SELECT check_name, game_id, team_id, opponent_id, game_date, possessions, pace, off_rating, def_rating
FROM (
    SELECT *, pace NOT BETWEEN 80 AND 130 AS team_pace_range,
           off_rating NOT BETWEEN 70 AND 160 OR def_rating NOT BETWEEN 70 AND 160 AS team_rating_range
    FROM {{fact_team_game_stats}}
) UNPIVOT (broken FOR check_name IN (team_pace_range, team_rating_range))
WHERE broken
