SELECT fetch_id, fetched_at, v['GAME_ID'] AS game_id, v['TEAM_ID']::BIGINT AS team_id,
       v['SEASON_ID'] AS season_id, v['GAME_DATE']::DATE AS game_date,
       v['TEAM_ABBREVIATION'] AS team_abbreviation, v['TEAM_NAME'] AS team_name, v['MATCHUP'] AS matchup,
       v['WL'] AS wl, v['MIN']::INT AS min, v['PTS']::INT AS pts, v['FGM']::INT AS fgm, v['FGA']::INT AS fga,
       v['FG3M']::INT AS fg3m, v['FG3A']::INT AS fg3a, v['FTM']::INT AS ftm, v['FTA']::INT AS fta,
       v['OREB']::INT AS oreb, v['DREB']::INT AS dreb, v['REB']::INT AS reb, v['AST']::INT AS ast,
       v['STL']::INT AS stl, v['BLK']::INT AS blk, v['TOV']::INT AS tov, v['PF']::INT AS pf,
       v['PLUS_MINUS']::DOUBLE AS plus_minus
FROM {{accepted_records}} WHERE source = 'game_list'
