-- The game type that each prefix of a game id stands for, and whether the warehouse covers it.
FROM (
    VALUES ('001', 'preseason', false), ('002', 'regular', true), ('003', 'allstar', false),
           ('004', 'playoffs', true), ('005', 'playin', true), ('006', 'nba_cup_final', true)
) AS game_types(prefix, game_type, in_scope)
