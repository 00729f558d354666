-- Latest delivery of each player-season, valid situations, identical rows once,
-- pivoted to the 'all' columns the link and the score read (NaN as NULL).
situ_latest AS (
  SELECT * FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY playerId, season) AS _latest FROM skater_situations)
  WHERE loaded_at = _latest
),
situ_long AS (
  SELECT DISTINCT playerId, season, name, team, position, games_played, situation,
         CASE WHEN isnan(I_F_goals) THEN NULL ELSE I_F_goals END AS I_F_goals,
         CASE WHEN isnan(I_F_shotsOnGoal) THEN NULL ELSE I_F_shotsOnGoal END AS I_F_shotsOnGoal,
         CASE WHEN isnan(I_F_hits) THEN NULL ELSE I_F_hits END AS I_F_hits,
         CASE WHEN isnan(I_F_penalityMinutes) THEN NULL ELSE I_F_penalityMinutes END AS I_F_penalityMinutes,
         CASE WHEN isnan(faceoffsWon) THEN NULL ELSE faceoffsWon END AS faceoffsWon,
         CASE WHEN isnan(faceoffsLost) THEN NULL ELSE faceoffsLost END AS faceoffsLost,
         CASE WHEN isnan(shotsBlockedByPlayer) THEN NULL ELSE shotsBlockedByPlayer END AS shotsBlockedByPlayer
  FROM situ_latest WHERE situation IN ('all', '5on5', '5on4', '4on5', 'other')
),
wide AS (
  SELECT playerId, season, name, team, position, games_played,
         max(CASE WHEN situation = 'all' THEN I_F_goals END) AS all_I_F_goals,
         max(CASE WHEN situation = 'all' THEN I_F_shotsOnGoal END) AS all_I_F_shotsOnGoal,
         max(CASE WHEN situation = 'all' THEN I_F_hits END) AS all_I_F_hits,
         max(CASE WHEN situation = 'all' THEN I_F_penalityMinutes END) AS all_I_F_penalityMinutes,
         max(CASE WHEN situation = 'all' THEN faceoffsWon END) AS all_faceoffsWon,
         max(CASE WHEN situation = 'all' THEN faceoffsLost END) AS all_faceoffsLost,
         max(CASE WHEN situation = 'all' THEN shotsBlockedByPlayer END) AS all_shotsBlockedByPlayer
  FROM situ_long GROUP BY playerId, season, name, team, position, games_played
)
