-- Every value of the metrics whose quantiles are estimated.
SELECT metric, season_type, value
FROM {{fact_team_game_stats}} UNPIVOT (value FOR metric IN (pace, off_rating, def_rating))
UNION ALL
SELECT metric, season_type, value
FROM {{fact_player_game_stats}} UNPIVOT (value FOR metric IN (min, true_shooting_pct))
