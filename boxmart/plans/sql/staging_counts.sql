SELECT 'stg_games' AS table_name, count(*) AS row_count, count(DISTINCT game_id) AS games,
       count(DISTINCT team_id) AS teams, NULL::BIGINT AS players, sum(pts)::BIGINT AS total_pts
FROM stg_games
UNION ALL
SELECT 'stg_player_box', count(*), count(DISTINCT game_id), count(DISTINCT team_id),
       count(DISTINCT player_id), sum(pts)::BIGINT
FROM stg_player_box
UNION ALL
SELECT 'stg_teams', count(*), NULL, count(DISTINCT team_id), NULL, NULL FROM stg_teams
UNION ALL
SELECT 'stg_players', count(*), NULL, count(DISTINCT team_id), count(DISTINCT player_id), NULL
FROM stg_players
