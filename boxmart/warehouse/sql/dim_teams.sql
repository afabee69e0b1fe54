SELECT team_id, coalesce(placed.team_name, named.team_name) AS team_name, team_city,
       named.team_name AS full_name, team_abbreviation AS abbreviation, conference, division
FROM (
    FROM stg_games QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) = 1
) AS named
LEFT JOIN (FROM stg_teams QUALIFY season = max(season) OVER (PARTITION BY team_id)) AS placed USING (team_id)
