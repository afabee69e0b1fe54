SELECT game_id, team_id, team_abbreviation, matchup,
       if(len(pieces) = 2, pieces[if(home_first, 1, 2)], NULL) AS home,
       if(len(pieces) = 2, pieces[if(home_first, 2, 1)], NULL) AS away
FROM (
    SELECT *, contains(matchup, ' vs. ') AS home_first,
           [regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            FOR piece IN string_split(matchup, if(home_first, ' vs. ', ' @ '))] AS pieces
    FROM stg_games
)
