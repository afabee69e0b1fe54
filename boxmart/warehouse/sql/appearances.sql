SELECT lines.*, sides.game_date FROM stg_player_box AS lines JOIN stg_games AS sides USING (game_id, team_id)
