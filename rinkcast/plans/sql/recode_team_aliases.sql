WITH {{box}},
raw AS (
  SELECT 'situational' AS feed, team AS team_raw FROM skater_situations
  UNION ALL SELECT 'boxscore', team FROM box
)
SELECT feed, team_raw,
       CASE team_raw WHEN 'ANH' THEN 'ANA' WHEN 'ARI' THEN 'UTA' WHEN 'ATL' THEN 'WPG' WHEN 'CLS' THEN 'CBJ'
            WHEN 'L.A' THEN 'LAK' WHEN 'LA' THEN 'LAK' WHEN 'MON' THEN 'MTL' WHEN 'N.J' THEN 'NJD'
            WHEN 'NJ' THEN 'NJD' WHEN 'S.J' THEN 'SJS' WHEN 'SJ' THEN 'SJS' WHEN 'T.B' THEN 'TBL'
            WHEN 'TB' THEN 'TBL' WHEN 'WAS' THEN 'WSH' ELSE team_raw END AS team,
       count(*) AS n_rows
FROM raw GROUP BY feed, team_raw
