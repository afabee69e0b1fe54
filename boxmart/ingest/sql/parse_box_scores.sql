SELECT fetch_id, fetched_at, v['gameId'] AS game_id, v['personId']::BIGINT AS player_id,
       v['teamId']::BIGINT AS team_id, v['teamTricode'] AS team_tricode, v['firstName'] AS first_name,
       v['familyName'] AS family_name, v['position'] AS position, v['comment'] AS comment,
       v['minutes'] AS minutes, v['fieldGoalsMade']::INT AS fgm, v['fieldGoalsAttempted']::INT AS fga,
       v['threePointersMade']::INT AS fg3m, v['threePointersAttempted']::INT AS fg3a,
       v['freeThrowsMade']::INT AS ftm, v['freeThrowsAttempted']::INT AS fta,
       v['reboundsOffensive']::INT AS oreb, v['reboundsDefensive']::INT AS dreb,
       v['reboundsTotal']::INT AS reb, v['assists']::INT AS ast, v['steals']::INT AS stl,
       v['blocks']::INT AS blk, v['turnovers']::INT AS turnovers, v['foulsPersonal']::INT AS pf,
       v['points']::INT AS pts, v['plusMinusPoints']::DOUBLE AS plus_minus
FROM {{accepted_records}} WHERE source = 'box_score'
