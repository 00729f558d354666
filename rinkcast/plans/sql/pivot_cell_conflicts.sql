WITH g AS (
  SELECT playerId, season, situation, count(DISTINCT loaded_at) AS n_versions,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM skater_situations GROUP BY playerId, season, situation HAVING count(DISTINCT loaded_at) >= 2
),
firsts AS (
  SELECT DISTINCT ON (s.playerId, s.season, s.situation) s.playerId, s.season, s.situation, s."icetime", s."I_F_goals", s."I_F_primaryAssists", s."I_F_secondaryAssists", s."I_F_shotsOnGoal", s."I_F_missedShots", s."I_F_blockedShotAttempts", s."I_F_rebounds", s."I_F_reboundGoals", s."penalties", s."I_F_hits", s."I_F_takeaways", s."I_F_giveaways", s."I_F_lowDangerShots", s."I_F_mediumDangerShots", s."I_F_highDangerShots", s."I_F_lowDangerGoals", s."I_F_mediumDangerGoals", s."I_F_highDangerGoals", s."shotsBlockedByPlayer", s."shifts", s."OnIce_F_goals", s."OnIce_A_goals", s."I_F_points", s."I_F_shotAttempts", s."I_F_penalityMinutes", s."faceoffsWon", s."faceoffsLost", s."I_F_xGoals", s."I_F_flurryAdjustedxGoals", s."OnIce_F_xGoals", s."OnIce_A_xGoals", s."gameScore", s."onIce_xGoalsPercentage", s."offIce_xGoalsPercentage", s."onIce_corsiPercentage", s."offIce_corsiPercentage", s."I_F_xOnGoal", s."I_F_xRebounds", s."I_F_xFreeze", s."I_F_xPlayStopped", s."I_F_xPlayContinuedInZone", s."I_F_xPlayContinuedOutsideZone", s."I_F_scoreVenueAdjustedxGoals", s."I_F_flurryScoreVenueAdjustedxGoals", s."I_F_lowDangerxGoals", s."I_F_mediumDangerxGoals", s."I_F_highDangerxGoals", s."I_F_scoreAdjustedShotsAttempts", s."I_F_scoreAdjustedUnblockedShotAttempts", s."I_F_xGoalsFromxReboundsOfShots", s."I_F_xGoalsFromActualReboundsOfShots", s."I_F_reboundxGoals", s."I_F_xGoals_with_earned_rebounds", s."I_F_xGoals_with_earned_rebounds_scoreAdjusted", s."I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted", s."timeOnBench", s."OnIce_F_xOnGoal", s."OnIce_F_flurryAdjustedxGoals", s."OnIce_F_scoreVenueAdjustedxGoals", s."OnIce_F_flurryScoreVenueAdjustedxGoals", s."OnIce_F_lowDangerxGoals", s."OnIce_F_mediumDangerxGoals", s."OnIce_F_highDangerxGoals", s."OnIce_F_scoreAdjustedShotsAttempts", s."OnIce_F_reboundxGoals", s."OnIce_F_xGoals_with_earned_rebounds", s."OnIce_A_xOnGoal", s."OnIce_A_flurryAdjustedxGoals", s."OnIce_A_scoreVenueAdjustedxGoals", s."OnIce_A_flurryScoreVenueAdjustedxGoals", s."OnIce_A_lowDangerxGoals", s."OnIce_A_mediumDangerxGoals", s."OnIce_A_highDangerxGoals", s."OnIce_A_scoreAdjustedShotsAttempts", s."OnIce_A_reboundxGoals", s."OnIce_A_xGoals_with_earned_rebounds", s."OffIce_F_xGoals", s."OffIce_A_xGoals", s."xGoalsForAfterShifts", s."xGoalsAgainstAfterShifts", s."corsiForAfterShifts"
  FROM skater_situations s JOIN g USING (playerId, season, situation) WHERE s.loaded_at = g.first_loaded_at
),
lasts AS (
  SELECT DISTINCT ON (s.playerId, s.season, s.situation) s.playerId, s.season, s.situation, s."icetime", s."I_F_goals", s."I_F_primaryAssists", s."I_F_secondaryAssists", s."I_F_shotsOnGoal", s."I_F_missedShots", s."I_F_blockedShotAttempts", s."I_F_rebounds", s."I_F_reboundGoals", s."penalties", s."I_F_hits", s."I_F_takeaways", s."I_F_giveaways", s."I_F_lowDangerShots", s."I_F_mediumDangerShots", s."I_F_highDangerShots", s."I_F_lowDangerGoals", s."I_F_mediumDangerGoals", s."I_F_highDangerGoals", s."shotsBlockedByPlayer", s."shifts", s."OnIce_F_goals", s."OnIce_A_goals", s."I_F_points", s."I_F_shotAttempts", s."I_F_penalityMinutes", s."faceoffsWon", s."faceoffsLost", s."I_F_xGoals", s."I_F_flurryAdjustedxGoals", s."OnIce_F_xGoals", s."OnIce_A_xGoals", s."gameScore", s."onIce_xGoalsPercentage", s."offIce_xGoalsPercentage", s."onIce_corsiPercentage", s."offIce_corsiPercentage", s."I_F_xOnGoal", s."I_F_xRebounds", s."I_F_xFreeze", s."I_F_xPlayStopped", s."I_F_xPlayContinuedInZone", s."I_F_xPlayContinuedOutsideZone", s."I_F_scoreVenueAdjustedxGoals", s."I_F_flurryScoreVenueAdjustedxGoals", s."I_F_lowDangerxGoals", s."I_F_mediumDangerxGoals", s."I_F_highDangerxGoals", s."I_F_scoreAdjustedShotsAttempts", s."I_F_scoreAdjustedUnblockedShotAttempts", s."I_F_xGoalsFromxReboundsOfShots", s."I_F_xGoalsFromActualReboundsOfShots", s."I_F_reboundxGoals", s."I_F_xGoals_with_earned_rebounds", s."I_F_xGoals_with_earned_rebounds_scoreAdjusted", s."I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted", s."timeOnBench", s."OnIce_F_xOnGoal", s."OnIce_F_flurryAdjustedxGoals", s."OnIce_F_scoreVenueAdjustedxGoals", s."OnIce_F_flurryScoreVenueAdjustedxGoals", s."OnIce_F_lowDangerxGoals", s."OnIce_F_mediumDangerxGoals", s."OnIce_F_highDangerxGoals", s."OnIce_F_scoreAdjustedShotsAttempts", s."OnIce_F_reboundxGoals", s."OnIce_F_xGoals_with_earned_rebounds", s."OnIce_A_xOnGoal", s."OnIce_A_flurryAdjustedxGoals", s."OnIce_A_scoreVenueAdjustedxGoals", s."OnIce_A_flurryScoreVenueAdjustedxGoals", s."OnIce_A_lowDangerxGoals", s."OnIce_A_mediumDangerxGoals", s."OnIce_A_highDangerxGoals", s."OnIce_A_scoreAdjustedShotsAttempts", s."OnIce_A_reboundxGoals", s."OnIce_A_xGoals_with_earned_rebounds", s."OffIce_F_xGoals", s."OffIce_A_xGoals", s."xGoalsForAfterShifts", s."xGoalsAgainstAfterShifts", s."corsiForAfterShifts"
  FROM skater_situations s JOIN g USING (playerId, season, situation) WHERE s.loaded_at = g.last_loaded_at
)
SELECT g.playerId, g.season, g.situation, g.n_versions, g.first_loaded_at, g.last_loaded_at,
       CAST(CASE WHEN f."icetime" IS NOT DISTINCT FROM l."icetime" OR (isnan(f."icetime") AND isnan(l."icetime")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_goals" IS NOT DISTINCT FROM l."I_F_goals" OR (isnan(f."I_F_goals") AND isnan(l."I_F_goals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_primaryAssists" IS NOT DISTINCT FROM l."I_F_primaryAssists" OR (isnan(f."I_F_primaryAssists") AND isnan(l."I_F_primaryAssists")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_secondaryAssists" IS NOT DISTINCT FROM l."I_F_secondaryAssists" OR (isnan(f."I_F_secondaryAssists") AND isnan(l."I_F_secondaryAssists")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_shotsOnGoal" IS NOT DISTINCT FROM l."I_F_shotsOnGoal" OR (isnan(f."I_F_shotsOnGoal") AND isnan(l."I_F_shotsOnGoal")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_missedShots" IS NOT DISTINCT FROM l."I_F_missedShots" OR (isnan(f."I_F_missedShots") AND isnan(l."I_F_missedShots")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_blockedShotAttempts" IS NOT DISTINCT FROM l."I_F_blockedShotAttempts" OR (isnan(f."I_F_blockedShotAttempts") AND isnan(l."I_F_blockedShotAttempts")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_rebounds" IS NOT DISTINCT FROM l."I_F_rebounds" OR (isnan(f."I_F_rebounds") AND isnan(l."I_F_rebounds")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_reboundGoals" IS NOT DISTINCT FROM l."I_F_reboundGoals" OR (isnan(f."I_F_reboundGoals") AND isnan(l."I_F_reboundGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."penalties" IS NOT DISTINCT FROM l."penalties" OR (isnan(f."penalties") AND isnan(l."penalties")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_hits" IS NOT DISTINCT FROM l."I_F_hits" OR (isnan(f."I_F_hits") AND isnan(l."I_F_hits")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_takeaways" IS NOT DISTINCT FROM l."I_F_takeaways" OR (isnan(f."I_F_takeaways") AND isnan(l."I_F_takeaways")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_giveaways" IS NOT DISTINCT FROM l."I_F_giveaways" OR (isnan(f."I_F_giveaways") AND isnan(l."I_F_giveaways")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_lowDangerShots" IS NOT DISTINCT FROM l."I_F_lowDangerShots" OR (isnan(f."I_F_lowDangerShots") AND isnan(l."I_F_lowDangerShots")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_mediumDangerShots" IS NOT DISTINCT FROM l."I_F_mediumDangerShots" OR (isnan(f."I_F_mediumDangerShots") AND isnan(l."I_F_mediumDangerShots")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_highDangerShots" IS NOT DISTINCT FROM l."I_F_highDangerShots" OR (isnan(f."I_F_highDangerShots") AND isnan(l."I_F_highDangerShots")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_lowDangerGoals" IS NOT DISTINCT FROM l."I_F_lowDangerGoals" OR (isnan(f."I_F_lowDangerGoals") AND isnan(l."I_F_lowDangerGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_mediumDangerGoals" IS NOT DISTINCT FROM l."I_F_mediumDangerGoals" OR (isnan(f."I_F_mediumDangerGoals") AND isnan(l."I_F_mediumDangerGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_highDangerGoals" IS NOT DISTINCT FROM l."I_F_highDangerGoals" OR (isnan(f."I_F_highDangerGoals") AND isnan(l."I_F_highDangerGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."shotsBlockedByPlayer" IS NOT DISTINCT FROM l."shotsBlockedByPlayer" OR (isnan(f."shotsBlockedByPlayer") AND isnan(l."shotsBlockedByPlayer")) THEN 0 ELSE 1 END
       + CASE WHEN f."shifts" IS NOT DISTINCT FROM l."shifts" OR (isnan(f."shifts") AND isnan(l."shifts")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_goals" IS NOT DISTINCT FROM l."OnIce_F_goals" OR (isnan(f."OnIce_F_goals") AND isnan(l."OnIce_F_goals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_goals" IS NOT DISTINCT FROM l."OnIce_A_goals" OR (isnan(f."OnIce_A_goals") AND isnan(l."OnIce_A_goals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_points" IS NOT DISTINCT FROM l."I_F_points" OR (isnan(f."I_F_points") AND isnan(l."I_F_points")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_shotAttempts" IS NOT DISTINCT FROM l."I_F_shotAttempts" OR (isnan(f."I_F_shotAttempts") AND isnan(l."I_F_shotAttempts")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_penalityMinutes" IS NOT DISTINCT FROM l."I_F_penalityMinutes" OR (isnan(f."I_F_penalityMinutes") AND isnan(l."I_F_penalityMinutes")) THEN 0 ELSE 1 END
       + CASE WHEN f."faceoffsWon" IS NOT DISTINCT FROM l."faceoffsWon" OR (isnan(f."faceoffsWon") AND isnan(l."faceoffsWon")) THEN 0 ELSE 1 END
       + CASE WHEN f."faceoffsLost" IS NOT DISTINCT FROM l."faceoffsLost" OR (isnan(f."faceoffsLost") AND isnan(l."faceoffsLost")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xGoals" IS NOT DISTINCT FROM l."I_F_xGoals" OR (isnan(f."I_F_xGoals") AND isnan(l."I_F_xGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_flurryAdjustedxGoals" IS NOT DISTINCT FROM l."I_F_flurryAdjustedxGoals" OR (isnan(f."I_F_flurryAdjustedxGoals") AND isnan(l."I_F_flurryAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_xGoals" IS NOT DISTINCT FROM l."OnIce_F_xGoals" OR (isnan(f."OnIce_F_xGoals") AND isnan(l."OnIce_F_xGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_xGoals" IS NOT DISTINCT FROM l."OnIce_A_xGoals" OR (isnan(f."OnIce_A_xGoals") AND isnan(l."OnIce_A_xGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."gameScore" IS NOT DISTINCT FROM l."gameScore" OR (isnan(f."gameScore") AND isnan(l."gameScore")) THEN 0 ELSE 1 END
       + CASE WHEN f."onIce_xGoalsPercentage" IS NOT DISTINCT FROM l."onIce_xGoalsPercentage" OR (isnan(f."onIce_xGoalsPercentage") AND isnan(l."onIce_xGoalsPercentage")) THEN 0 ELSE 1 END
       + CASE WHEN f."offIce_xGoalsPercentage" IS NOT DISTINCT FROM l."offIce_xGoalsPercentage" OR (isnan(f."offIce_xGoalsPercentage") AND isnan(l."offIce_xGoalsPercentage")) THEN 0 ELSE 1 END
       + CASE WHEN f."onIce_corsiPercentage" IS NOT DISTINCT FROM l."onIce_corsiPercentage" OR (isnan(f."onIce_corsiPercentage") AND isnan(l."onIce_corsiPercentage")) THEN 0 ELSE 1 END
       + CASE WHEN f."offIce_corsiPercentage" IS NOT DISTINCT FROM l."offIce_corsiPercentage" OR (isnan(f."offIce_corsiPercentage") AND isnan(l."offIce_corsiPercentage")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xOnGoal" IS NOT DISTINCT FROM l."I_F_xOnGoal" OR (isnan(f."I_F_xOnGoal") AND isnan(l."I_F_xOnGoal")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xRebounds" IS NOT DISTINCT FROM l."I_F_xRebounds" OR (isnan(f."I_F_xRebounds") AND isnan(l."I_F_xRebounds")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xFreeze" IS NOT DISTINCT FROM l."I_F_xFreeze" OR (isnan(f."I_F_xFreeze") AND isnan(l."I_F_xFreeze")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xPlayStopped" IS NOT DISTINCT FROM l."I_F_xPlayStopped" OR (isnan(f."I_F_xPlayStopped") AND isnan(l."I_F_xPlayStopped")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xPlayContinuedInZone" IS NOT DISTINCT FROM l."I_F_xPlayContinuedInZone" OR (isnan(f."I_F_xPlayContinuedInZone") AND isnan(l."I_F_xPlayContinuedInZone")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xPlayContinuedOutsideZone" IS NOT DISTINCT FROM l."I_F_xPlayContinuedOutsideZone" OR (isnan(f."I_F_xPlayContinuedOutsideZone") AND isnan(l."I_F_xPlayContinuedOutsideZone")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_scoreVenueAdjustedxGoals" IS NOT DISTINCT FROM l."I_F_scoreVenueAdjustedxGoals" OR (isnan(f."I_F_scoreVenueAdjustedxGoals") AND isnan(l."I_F_scoreVenueAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_flurryScoreVenueAdjustedxGoals" IS NOT DISTINCT FROM l."I_F_flurryScoreVenueAdjustedxGoals" OR (isnan(f."I_F_flurryScoreVenueAdjustedxGoals") AND isnan(l."I_F_flurryScoreVenueAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_lowDangerxGoals" IS NOT DISTINCT FROM l."I_F_lowDangerxGoals" OR (isnan(f."I_F_lowDangerxGoals") AND isnan(l."I_F_lowDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_mediumDangerxGoals" IS NOT DISTINCT FROM l."I_F_mediumDangerxGoals" OR (isnan(f."I_F_mediumDangerxGoals") AND isnan(l."I_F_mediumDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_highDangerxGoals" IS NOT DISTINCT FROM l."I_F_highDangerxGoals" OR (isnan(f."I_F_highDangerxGoals") AND isnan(l."I_F_highDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_scoreAdjustedShotsAttempts" IS NOT DISTINCT FROM l."I_F_scoreAdjustedShotsAttempts" OR (isnan(f."I_F_scoreAdjustedShotsAttempts") AND isnan(l."I_F_scoreAdjustedShotsAttempts")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_scoreAdjustedUnblockedShotAttempts" IS NOT DISTINCT FROM l."I_F_scoreAdjustedUnblockedShotAttempts" OR (isnan(f."I_F_scoreAdjustedUnblockedShotAttempts") AND isnan(l."I_F_scoreAdjustedUnblockedShotAttempts")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xGoalsFromxReboundsOfShots" IS NOT DISTINCT FROM l."I_F_xGoalsFromxReboundsOfShots" OR (isnan(f."I_F_xGoalsFromxReboundsOfShots") AND isnan(l."I_F_xGoalsFromxReboundsOfShots")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xGoalsFromActualReboundsOfShots" IS NOT DISTINCT FROM l."I_F_xGoalsFromActualReboundsOfShots" OR (isnan(f."I_F_xGoalsFromActualReboundsOfShots") AND isnan(l."I_F_xGoalsFromActualReboundsOfShots")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_reboundxGoals" IS NOT DISTINCT FROM l."I_F_reboundxGoals" OR (isnan(f."I_F_reboundxGoals") AND isnan(l."I_F_reboundxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xGoals_with_earned_rebounds" IS NOT DISTINCT FROM l."I_F_xGoals_with_earned_rebounds" OR (isnan(f."I_F_xGoals_with_earned_rebounds") AND isnan(l."I_F_xGoals_with_earned_rebounds")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xGoals_with_earned_rebounds_scoreAdjusted" IS NOT DISTINCT FROM l."I_F_xGoals_with_earned_rebounds_scoreAdjusted" OR (isnan(f."I_F_xGoals_with_earned_rebounds_scoreAdjusted") AND isnan(l."I_F_xGoals_with_earned_rebounds_scoreAdjusted")) THEN 0 ELSE 1 END
       + CASE WHEN f."I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted" IS NOT DISTINCT FROM l."I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted" OR (isnan(f."I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted") AND isnan(l."I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted")) THEN 0 ELSE 1 END
       + CASE WHEN f."timeOnBench" IS NOT DISTINCT FROM l."timeOnBench" OR (isnan(f."timeOnBench") AND isnan(l."timeOnBench")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_xOnGoal" IS NOT DISTINCT FROM l."OnIce_F_xOnGoal" OR (isnan(f."OnIce_F_xOnGoal") AND isnan(l."OnIce_F_xOnGoal")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_flurryAdjustedxGoals" IS NOT DISTINCT FROM l."OnIce_F_flurryAdjustedxGoals" OR (isnan(f."OnIce_F_flurryAdjustedxGoals") AND isnan(l."OnIce_F_flurryAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_scoreVenueAdjustedxGoals" IS NOT DISTINCT FROM l."OnIce_F_scoreVenueAdjustedxGoals" OR (isnan(f."OnIce_F_scoreVenueAdjustedxGoals") AND isnan(l."OnIce_F_scoreVenueAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_flurryScoreVenueAdjustedxGoals" IS NOT DISTINCT FROM l."OnIce_F_flurryScoreVenueAdjustedxGoals" OR (isnan(f."OnIce_F_flurryScoreVenueAdjustedxGoals") AND isnan(l."OnIce_F_flurryScoreVenueAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_lowDangerxGoals" IS NOT DISTINCT FROM l."OnIce_F_lowDangerxGoals" OR (isnan(f."OnIce_F_lowDangerxGoals") AND isnan(l."OnIce_F_lowDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_mediumDangerxGoals" IS NOT DISTINCT FROM l."OnIce_F_mediumDangerxGoals" OR (isnan(f."OnIce_F_mediumDangerxGoals") AND isnan(l."OnIce_F_mediumDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_highDangerxGoals" IS NOT DISTINCT FROM l."OnIce_F_highDangerxGoals" OR (isnan(f."OnIce_F_highDangerxGoals") AND isnan(l."OnIce_F_highDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_scoreAdjustedShotsAttempts" IS NOT DISTINCT FROM l."OnIce_F_scoreAdjustedShotsAttempts" OR (isnan(f."OnIce_F_scoreAdjustedShotsAttempts") AND isnan(l."OnIce_F_scoreAdjustedShotsAttempts")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_reboundxGoals" IS NOT DISTINCT FROM l."OnIce_F_reboundxGoals" OR (isnan(f."OnIce_F_reboundxGoals") AND isnan(l."OnIce_F_reboundxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_F_xGoals_with_earned_rebounds" IS NOT DISTINCT FROM l."OnIce_F_xGoals_with_earned_rebounds" OR (isnan(f."OnIce_F_xGoals_with_earned_rebounds") AND isnan(l."OnIce_F_xGoals_with_earned_rebounds")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_xOnGoal" IS NOT DISTINCT FROM l."OnIce_A_xOnGoal" OR (isnan(f."OnIce_A_xOnGoal") AND isnan(l."OnIce_A_xOnGoal")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_flurryAdjustedxGoals" IS NOT DISTINCT FROM l."OnIce_A_flurryAdjustedxGoals" OR (isnan(f."OnIce_A_flurryAdjustedxGoals") AND isnan(l."OnIce_A_flurryAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_scoreVenueAdjustedxGoals" IS NOT DISTINCT FROM l."OnIce_A_scoreVenueAdjustedxGoals" OR (isnan(f."OnIce_A_scoreVenueAdjustedxGoals") AND isnan(l."OnIce_A_scoreVenueAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_flurryScoreVenueAdjustedxGoals" IS NOT DISTINCT FROM l."OnIce_A_flurryScoreVenueAdjustedxGoals" OR (isnan(f."OnIce_A_flurryScoreVenueAdjustedxGoals") AND isnan(l."OnIce_A_flurryScoreVenueAdjustedxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_lowDangerxGoals" IS NOT DISTINCT FROM l."OnIce_A_lowDangerxGoals" OR (isnan(f."OnIce_A_lowDangerxGoals") AND isnan(l."OnIce_A_lowDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_mediumDangerxGoals" IS NOT DISTINCT FROM l."OnIce_A_mediumDangerxGoals" OR (isnan(f."OnIce_A_mediumDangerxGoals") AND isnan(l."OnIce_A_mediumDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_highDangerxGoals" IS NOT DISTINCT FROM l."OnIce_A_highDangerxGoals" OR (isnan(f."OnIce_A_highDangerxGoals") AND isnan(l."OnIce_A_highDangerxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_scoreAdjustedShotsAttempts" IS NOT DISTINCT FROM l."OnIce_A_scoreAdjustedShotsAttempts" OR (isnan(f."OnIce_A_scoreAdjustedShotsAttempts") AND isnan(l."OnIce_A_scoreAdjustedShotsAttempts")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_reboundxGoals" IS NOT DISTINCT FROM l."OnIce_A_reboundxGoals" OR (isnan(f."OnIce_A_reboundxGoals") AND isnan(l."OnIce_A_reboundxGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OnIce_A_xGoals_with_earned_rebounds" IS NOT DISTINCT FROM l."OnIce_A_xGoals_with_earned_rebounds" OR (isnan(f."OnIce_A_xGoals_with_earned_rebounds") AND isnan(l."OnIce_A_xGoals_with_earned_rebounds")) THEN 0 ELSE 1 END
       + CASE WHEN f."OffIce_F_xGoals" IS NOT DISTINCT FROM l."OffIce_F_xGoals" OR (isnan(f."OffIce_F_xGoals") AND isnan(l."OffIce_F_xGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."OffIce_A_xGoals" IS NOT DISTINCT FROM l."OffIce_A_xGoals" OR (isnan(f."OffIce_A_xGoals") AND isnan(l."OffIce_A_xGoals")) THEN 0 ELSE 1 END
       + CASE WHEN f."xGoalsForAfterShifts" IS NOT DISTINCT FROM l."xGoalsForAfterShifts" OR (isnan(f."xGoalsForAfterShifts") AND isnan(l."xGoalsForAfterShifts")) THEN 0 ELSE 1 END
       + CASE WHEN f."xGoalsAgainstAfterShifts" IS NOT DISTINCT FROM l."xGoalsAgainstAfterShifts" OR (isnan(f."xGoalsAgainstAfterShifts") AND isnan(l."xGoalsAgainstAfterShifts")) THEN 0 ELSE 1 END
       + CASE WHEN f."corsiForAfterShifts" IS NOT DISTINCT FROM l."corsiForAfterShifts" OR (isnan(f."corsiForAfterShifts") AND isnan(l."corsiForAfterShifts")) THEN 0 ELSE 1 END AS INTEGER) AS n_changed_metrics
FROM g JOIN firsts f USING (playerId, season, situation) JOIN lasts l USING (playerId, season, situation)
