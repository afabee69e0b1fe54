-- Each staged side as 'home' or 'away', or null if its matchup names no home team.
SELECT *,
       CASE team_abbreviation = if(len(versus) > 1, versus[1], string_split(matchup, ' @ ')[2])
           WHEN true THEN 'home' WHEN false THEN 'away'
       END AS side_role
FROM (SELECT *, string_split(matchup, ' vs. ') AS versus FROM stg_games)
