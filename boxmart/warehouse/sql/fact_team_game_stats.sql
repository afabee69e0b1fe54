WITH games AS {{dim_games}}
FROM {{team_facts_of_games}}
