SELECT prefix FROM {{game_types}} WHERE in_scope
