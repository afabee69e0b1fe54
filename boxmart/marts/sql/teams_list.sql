SELECT team_id, abbreviation, full_name, conference, division,
       row_number() OVER (ORDER BY full_name, team_id) AS list_no
FROM {{dim_teams}}
