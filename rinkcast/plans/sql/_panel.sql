-- Preset-v2 weights, the scored pairs and the season panel (teams recoded).
w2 AS (
  SELECT max(CASE WHEN statistic = 'Goals' THEN weight END) AS w_goals,
         max(CASE WHEN statistic = 'Assists' THEN weight END) AS w_assists,
         max(CASE WHEN statistic = '+/-' THEN weight END) AS w_pm,
         max(CASE WHEN statistic = 'PIM' THEN weight END) AS w_pim,
         max(CASE WHEN statistic = 'PP_Goals' THEN weight END) AS w_ppg,
         max(CASE WHEN statistic = 'PP_Assists' THEN weight END) AS w_ppa,
         max(CASE WHEN statistic = 'SH_Goals' THEN weight END) AS w_shg,
         max(CASE WHEN statistic = 'SH_Assists' THEN weight END) AS w_sha,
         max(CASE WHEN statistic = 'Faceoffs_Won' THEN weight END) AS w_fw,
         max(CASE WHEN statistic = 'Faceoffs_Lost' THEN weight END) AS w_fl,
         max(CASE WHEN statistic = 'Hits' THEN weight END) AS w_hits,
         max(CASE WHEN statistic = 'Blocked_Shots' THEN weight END) AS w_blk
  FROM scoring_weights WHERE preset = 'v2'
),
scored AS (
  SELECT p.*,
         CAST(CAST(all_I_F_goals AS DECIMAL(24,6)) * w_goals + CAST(Assists AS DECIMAL(24,6)) * w_assists
            + CAST(Plus_Minus AS DECIMAL(24,6)) * w_pm + CAST(all_I_F_penalityMinutes AS DECIMAL(24,6)) * w_pim
            + CAST(PP_Goals AS DECIMAL(24,6)) * w_ppg + CAST(PP_Assists AS DECIMAL(24,6)) * w_ppa
            + CAST(SH_Goals AS DECIMAL(24,6)) * w_shg + CAST(SH_Assists AS DECIMAL(24,6)) * w_sha
            + CAST(all_faceoffsWon AS DECIMAL(24,6)) * w_fw + CAST(all_faceoffsLost AS DECIMAL(24,6)) * w_fl
            + CAST(all_I_F_hits AS DECIMAL(24,6)) * w_hits
            + CAST(all_shotsBlockedByPlayer AS DECIMAL(24,6)) * w_blk AS DOUBLE) AS Fantasy_Points
  FROM pairs p CROSS JOIN w2
),
panel AS (
  SELECT playerId, season, name,
         CASE team WHEN 'ANH' THEN 'ANA' WHEN 'ARI' THEN 'UTA' WHEN 'ATL' THEN 'WPG' WHEN 'CLS' THEN 'CBJ'
                   WHEN 'L.A' THEN 'LAK' WHEN 'LA' THEN 'LAK' WHEN 'MON' THEN 'MTL' WHEN 'N.J' THEN 'NJD'
                   WHEN 'NJ' THEN 'NJD' WHEN 'S.J' THEN 'SJS' WHEN 'SJ' THEN 'SJS' WHEN 'T.B' THEN 'TBL'
                   WHEN 'TB' THEN 'TBL' WHEN 'WAS' THEN 'WSH' ELSE team END AS team,
         position, games_played, all_I_F_goals AS Goals, Assists, Plus_Minus,
         all_I_F_penalityMinutes AS PIM, PP_Goals, PP_Assists, SH_Goals, SH_Assists,
         all_faceoffsWon AS Faceoffs_Won, all_faceoffsLost AS Faceoffs_Lost, all_I_F_hits AS Hits,
         all_shotsBlockedByPlayer AS Blocked_Shots, Fantasy_Points
  FROM scored
),
upanel AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, count(*) OVER (PARTITION BY playerId, season) AS _k FROM panel) WHERE _k = 1
)
