WITH records AS (
    SELECT season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
    FROM {{seasonal_team_facts}} WHERE season_type = 'regular' AND won IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT records.*, conference, division FROM records ASOF LEFT JOIN stg_teams USING (team_id, season)
)
SELECT own.season, own.team_id, own.conference, own.division, own.wins, own.losses,
       100 * own.wins / (own.wins + own.losses) AS win_pct,
       if(own.conference IS NULL, NULL, 1 + count(better.team_id)) AS conference_rank,
       if(own.conference || own.division IS NULL, NULL, 1 + count(*) FILTER (better.division = own.division))
           AS division_rank
FROM placed AS own
LEFT JOIN placed AS better
    ON better.season = own.season AND better.conference = own.conference
    AND better.wins * own.losses > own.wins * better.losses
GROUP BY own.season, own.team_id, own.conference, own.division, own.wins, own.losses
