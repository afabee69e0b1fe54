SELECT fetch_id, fetched_at, v['PLAYER_ID']::BIGINT AS player_id, v['TeamID']::BIGINT AS team_id, season,
       v['PLAYER'] AS player_name, v['POSITION'] AS position, v['NUM'] AS jersey_num, v['HEIGHT'] AS height,
       v['WEIGHT'] AS weight, v['AGE']::DOUBLE AS age
FROM {{accepted_records}} WHERE source = 'roster'
