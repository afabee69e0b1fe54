WITH facts AS {{fact_team_game_stats}}
SELECT 'team_off_def_mirror' AS check_name, game_id, own.team_id, own.opponent_id,
       other.opponent_id AS other_opponent_id, own.def_rating, other.off_rating AS other_off_rating
FROM facts AS own JOIN facts AS other USING (game_id)
WHERE other.team_id = own.opponent_id AND abs(round(100 * own.def_rating) - round(100 * other.off_rating)) > 1
