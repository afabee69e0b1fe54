WITH moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id)
               AS moved
    FROM {{appearances}}
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS stint_no
    FROM moves
)
SELECT player_id, stint_no, team_id, min(game_date) AS first_date, max(game_date) AS last_date,
       count(*) AS appearances, count(minutes) AS played,
       stint_no = max(stint_no) OVER (PARTITION BY player_id) AS is_current
FROM numbered GROUP BY player_id, stint_no, team_id
