SELECT player_id, trim(concat(first_name, ' ', family_name), ' ') AS player_name, listed.position,
       seen.team_id
FROM (
    FROM {{appearances}}
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) = 1
) AS seen
LEFT JOIN (
    FROM stg_players QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, team_id) = 1
) AS listed USING (player_id)
