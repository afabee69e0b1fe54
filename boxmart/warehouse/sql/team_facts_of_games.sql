-- The team facts against a relation named games. p is 200 times the possessions, to round exactly.
WITH sides AS (
    SELECT * EXCLUDE (game_date),
           100 * (fga::HUGEINT - oreb + tov) + 44 * fta::HUGEINT AS used,
           200 * fga::HUGEINT + 88 * fta::HUGEINT AS shots
    FROM stg_games
),
pairs AS (
    SELECT own.*, other.team_id AS opponent_id, other.pts AS opp_pts, own.used + other.used AS p,
           own.pts::HUGEINT - other.pts AS margin
    FROM sides AS own JOIN sides AS other USING (game_id) WHERE own.team_id <> other.team_id
)
SELECT game_id, team_id, opponent_id, pts, opp_pts, wl = 'W' AS won, team_id = home_team_id AS is_home,
       reb, oreb, dreb, ast, stl, blk, fgm, fga, fg3m, fg3a, ftm, fta, tov AS turnovers, pf,
       sign(p) * ((abs(p) + 1) // 2) / 100 AS possessions,
       if(min > 0, sign(p) * ((240 * abs(p) + min) // (2 * min::HUGEINT)) / 100, NULL) AS pace,
       if(p > 0, sign(pts) * ((4000000 * abs(pts::HUGEINT) + p) // (2 * p)) / 100, NULL) AS off_rating,
       if(p > 0, sign(opp_pts) * ((4000000 * abs(opp_pts::HUGEINT) + p) // (2 * p)) / 100, NULL)
           AS def_rating,
       if(p > 0, sign(margin) * ((4000000 * abs(margin) + p) // (2 * p)) / 100, NULL) AS net_rating,
       if(shots > 0, sign(pts) * ((1000000 * abs(pts::HUGEINT) + shots // 2) // shots) / 10000, NULL)
           AS true_shooting_pct,
       game_date, season_type
FROM pairs JOIN games USING (game_id)
