-- The player facts against a relation named games. Quotients are rounded in whole numbers, to be exact.
WITH played AS (
    SELECT *,
           regexp_extract(minutes, '^(-?[0-9]{1,9})(?::([0-9]{1,9}))?$', ['m', 's']) AS clock,
           60 * try_cast(clock['m'] AS BIGINT) + coalesce(try_cast(clock['s'] AS BIGINT), 0) AS secs,
           200 * fga::HUGEINT + 88 * fta::HUGEINT AS shots,
           2 * fgm::HUGEINT + fg3m AS makes
    FROM stg_player_box WHERE minutes IS NOT NULL
)
SELECT game_id, player_id, team_id, sign(secs) * ((1000 * abs(secs) + 30) // 60) / 1000 AS min,
       pts, reb, oreb, dreb, ast, stl, blk, fgm, fga, fg3m, fg3a, ftm, fta, turnovers, pf, plus_minus,
       if(shots > 0, sign(pts) * ((1000000 * abs(pts::HUGEINT) + shots // 2) // shots) / 10000, NULL)
           AS true_shooting_pct,
       if(fga > 0, sign(makes) * ((10000 * abs(makes) + fga) // (2 * fga::HUGEINT)) / 10000, NULL) AS efg_pct,
       game_date, team_id = home_team_id AS is_home, season_type
FROM played JOIN games USING (game_id)
