FROM {{load_games}}
