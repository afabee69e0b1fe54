-- The source fields that fill a staging column, with that column's type and whether it may be null.
SELECT source, unnest(string_split(fields, ' ')) AS field, kind, required
FROM (
    VALUES ('game_list', 'GAME_ID SEASON_ID TEAM_ABBREVIATION TEAM_NAME MATCHUP', 'text', true),
           ('game_list', 'TEAM_ID', 'bigint', true),
           ('game_list', 'GAME_DATE', 'date', true),
           ('game_list', 'WL', 'text', false),
           ('game_list', 'MIN PTS FGM FGA FG3M FG3A FTM FTA OREB DREB REB AST STL BLK TOV PF', 'int', false),
           ('game_list', 'PLUS_MINUS', 'double', false),
           ('box_score', 'gameId teamTricode', 'text', true),
           ('box_score', 'teamId personId', 'bigint', true),
           ('box_score', 'firstName familyName position comment minutes', 'text', false),
           ('box_score', 'fieldGoalsMade fieldGoalsAttempted', 'int', true),
           ('box_score', 'threePointersMade threePointersAttempted', 'int', true),
           ('box_score', 'freeThrowsMade freeThrowsAttempted', 'int', true),
           ('box_score', 'reboundsOffensive reboundsDefensive reboundsTotal', 'int', true),
           ('box_score', 'assists steals blocks turnovers foulsPersonal points', 'int', true),
           ('box_score', 'plusMinusPoints', 'double', false),
           ('standings', 'TeamID', 'bigint', true),
           ('standings', 'TeamCity TeamName Conference Division', 'text', false),
           ('roster', 'PLAYER_ID TeamID', 'bigint', true),
           ('roster', 'PLAYER POSITION NUM HEIGHT WEIGHT', 'text', false),
           ('roster', 'AGE', 'double', false)
) AS mapped(source, fields, kind, required)
