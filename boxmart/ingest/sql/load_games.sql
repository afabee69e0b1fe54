WITH incoming_sides AS {{parse_game_lists}}
FROM {{upserted_games}}
