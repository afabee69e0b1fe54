SELECT source,
       concat_ws('&', 'game_id=' || game_id, 'team_id=' || team_id, 'season=' || season,
                 'game_date=' || strftime(game_date, '%m/%d/%Y')) AS request,
       count(*) AS attempts, max(fetched_at) AS last_tried,
       last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM {{landed_responses}} JOIN {{payload_validation}} USING (source, fetch_id)
GROUP BY source, request HAVING bool_and(status <> 'accepted')
