WITH runs AS (
    SELECT *, count(*) OVER so_far AS game_no, count(*) FILTER (won) OVER so_far AS wins,
           count(*) FILTER (NOT won) OVER so_far AS losses, avg(net_rating) OVER so_far AS net_to_date,
           avg(net_rating) OVER (so_far ROWS 9 PRECEDING) AS last_ten
    FROM {{seasonal_team_facts}} WHERE won IS NOT NULL
    WINDOW so_far AS (PARTITION BY team_id, season, season_type ORDER BY game_date, game_id, opponent_id)
)
SELECT team_id, season, season_type, game_id, opponent_id, game_date, game_no, wins, losses,
       100 * wins / game_no AS win_pct,
       if(won, 1, -1) * row_number() OVER (
           PARTITION BY team_id, season, season_type, won, if(won, losses, wins) ORDER BY game_no
       ) AS streak,
       net_to_date, if(game_no >= 10, last_ten, NULL) AS roll_net
FROM runs
