SELECT player_id, player_name, label, games, ppg
FROM {{players_list}} ORDER BY ppg DESC, player_name, player_id LIMIT 1
