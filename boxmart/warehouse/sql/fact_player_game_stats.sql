WITH games AS {{dim_games}}
FROM {{player_facts_of_games}}
