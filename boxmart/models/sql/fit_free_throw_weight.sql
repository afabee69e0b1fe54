WITH sides AS (SELECT game_id, team_id, fga::DOUBLE - oreb + tov AS ended, fta::DOUBLE AS fta FROM stg_games),
gaps AS (
    SELECT season, home.ended - away.ended AS d, home.fta - away.fta AS f
    FROM {{dim_games}} AS games
    JOIN sides AS home ON home.game_id = games.game_id AND home.team_id = home_team_id
    JOIN sides AS away ON away.game_id = games.game_id AND away.team_id = away_team_id
    WHERE season IS NOT NULL AND d + f IS NOT NULL
),
fits AS (SELECT season, -sum(d * f) / nullif(sum(f * f), 0) AS weight FROM gaps GROUP BY season)
SELECT season, count(*) AS games, weight, sqrt(avg((d + weight * f) ** 2)) AS rms_gap,
       sqrt(avg((d + 0.44 * f) ** 2)) AS rms_gap_default
FROM gaps JOIN fits USING (season) GROUP BY season, weight
