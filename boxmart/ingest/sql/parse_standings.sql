SELECT fetch_id, fetched_at, v['TeamID']::BIGINT AS team_id, season, v['TeamCity'] AS team_city,
       v['TeamName'] AS team_name, v['Conference'] AS conference, v['Division'] AS division
FROM {{accepted_records}} WHERE source = 'standings'
