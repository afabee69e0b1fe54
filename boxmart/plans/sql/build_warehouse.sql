SELECT 'dim_teams' AS table_name, count(*) AS row_count, NULL::BIGINT AS games,
       count(DISTINCT team_id) AS teams, NULL::BIGINT AS players, NULL::BIGINT AS total_pts
FROM {{dim_teams}}
UNION ALL
SELECT 'dim_games', count(*), count(DISTINCT game_id), NULL, NULL, NULL FROM {{dim_games}}
UNION ALL
SELECT 'dim_players', count(*), NULL, count(DISTINCT team_id), count(DISTINCT player_id), NULL
FROM {{dim_players}}
UNION ALL
SELECT 'fact_player_game_stats', count(*), count(DISTINCT game_id), count(DISTINCT team_id),
       count(DISTINCT player_id), sum(pts)::BIGINT
FROM {{fact_player_game_stats}}
UNION ALL
SELECT 'fact_team_game_stats', count(*), count(DISTINCT game_id), count(DISTINCT team_id), NULL,
       sum(pts)::BIGINT
FROM {{fact_team_game_stats}}
