SELECT game_id, count(*) AS lines, count(*) FILTER (commented) AS dnp_lines,
       lines - dnp_lines AS played_lines, dnp_lines / lines AS dnp_share,
       count(minutes) FILTER (commented) AS commented_with_minutes,
       count(*) FILTER (NOT commented AND minutes IS NULL) AS silent_without_minutes
FROM {{commented_lines}} GROUP BY game_id
