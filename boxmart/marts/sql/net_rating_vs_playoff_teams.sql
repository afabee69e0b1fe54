WITH playoff_teams AS (
    SELECT season, unnest([home_team_id, away_team_id]) AS team_id
    FROM {{dim_games}} WHERE season_type = 'playoffs'
),
marked AS (
    SELECT *, EXISTS (
               FROM playoff_teams AS p WHERE p.season = facts.season AND p.team_id = facts.opponent_id
           ) AS vs_playoff_team
    FROM {{seasonal_team_facts}} AS facts WHERE season_type = 'regular'
)
SELECT season, team_id, vs_playoff_team, count(*) AS games, count(*) FILTER (won) AS wins,
       avg(COLUMNS('_rating$'))
FROM marked GROUP BY season, team_id, vs_playoff_team
