-- Every situational row with the reason of its first failed check (NULL if accepted).
checked AS (
  SELECT playerId, season, situation, loaded_at,
         CASE WHEN situation IS NULL OR situation NOT IN ('all', '5on5', '5on4', '4on5', 'other') THEN 'bad_situation'
              WHEN coalesce(games_played < 1, false) THEN 'bad_games'
              WHEN coalesce(season <> TRY_CAST(regexp_extract(source_file, 'situational_([0-9]{4})', 1) AS INTEGER), false) THEN 'season_mismatch'
              WHEN coalesce("icetime" < 0, false)
              OR coalesce("I_F_goals" < 0, false)
              OR coalesce("I_F_primaryAssists" < 0, false)
              OR coalesce("I_F_secondaryAssists" < 0, false)
              OR coalesce("I_F_shotsOnGoal" < 0, false)
              OR coalesce("I_F_missedShots" < 0, false)
              OR coalesce("I_F_blockedShotAttempts" < 0, false)
              OR coalesce("I_F_rebounds" < 0, false)
              OR coalesce("I_F_reboundGoals" < 0, false)
              OR coalesce("penalties" < 0, false)
              OR coalesce("I_F_hits" < 0, false)
              OR coalesce("I_F_takeaways" < 0, false)
              OR coalesce("I_F_giveaways" < 0, false)
              OR coalesce("I_F_lowDangerShots" < 0, false)
              OR coalesce("I_F_mediumDangerShots" < 0, false)
              OR coalesce("I_F_highDangerShots" < 0, false)
              OR coalesce("I_F_lowDangerGoals" < 0, false)
              OR coalesce("I_F_mediumDangerGoals" < 0, false)
              OR coalesce("I_F_highDangerGoals" < 0, false)
              OR coalesce("shotsBlockedByPlayer" < 0, false)
              OR coalesce("shifts" < 0, false)
              OR coalesce("OnIce_F_goals" < 0, false)
              OR coalesce("OnIce_A_goals" < 0, false)
              OR coalesce("I_F_points" < 0, false)
              OR coalesce("I_F_shotAttempts" < 0, false)
              OR coalesce("I_F_penalityMinutes" < 0, false)
              OR coalesce("faceoffsWon" < 0, false)
              OR coalesce("faceoffsLost" < 0, false)
              OR coalesce("I_F_xGoals" < 0, false)
              OR coalesce("I_F_flurryAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_F_xGoals" < 0, false)
              OR coalesce("OnIce_A_xGoals" < 0, false)
              OR coalesce("gameScore" < 0, false)
              OR coalesce("onIce_xGoalsPercentage" < 0, false)
              OR coalesce("offIce_xGoalsPercentage" < 0, false)
              OR coalesce("onIce_corsiPercentage" < 0, false)
              OR coalesce("offIce_corsiPercentage" < 0, false)
              OR coalesce("I_F_xOnGoal" < 0, false)
              OR coalesce("I_F_xRebounds" < 0, false)
              OR coalesce("I_F_xFreeze" < 0, false)
              OR coalesce("I_F_xPlayStopped" < 0, false)
              OR coalesce("I_F_xPlayContinuedInZone" < 0, false)
              OR coalesce("I_F_xPlayContinuedOutsideZone" < 0, false)
              OR coalesce("I_F_scoreVenueAdjustedxGoals" < 0, false)
              OR coalesce("I_F_flurryScoreVenueAdjustedxGoals" < 0, false)
              OR coalesce("I_F_lowDangerxGoals" < 0, false)
              OR coalesce("I_F_mediumDangerxGoals" < 0, false)
              OR coalesce("I_F_highDangerxGoals" < 0, false)
              OR coalesce("I_F_scoreAdjustedShotsAttempts" < 0, false)
              OR coalesce("I_F_scoreAdjustedUnblockedShotAttempts" < 0, false)
              OR coalesce("I_F_xGoalsFromxReboundsOfShots" < 0, false)
              OR coalesce("I_F_xGoalsFromActualReboundsOfShots" < 0, false)
              OR coalesce("I_F_reboundxGoals" < 0, false)
              OR coalesce("I_F_xGoals_with_earned_rebounds" < 0, false)
              OR coalesce("I_F_xGoals_with_earned_rebounds_scoreAdjusted" < 0, false)
              OR coalesce("I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted" < 0, false)
              OR coalesce("timeOnBench" < 0, false)
              OR coalesce("OnIce_F_xOnGoal" < 0, false)
              OR coalesce("OnIce_F_flurryAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_F_scoreVenueAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_F_flurryScoreVenueAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_F_lowDangerxGoals" < 0, false)
              OR coalesce("OnIce_F_mediumDangerxGoals" < 0, false)
              OR coalesce("OnIce_F_highDangerxGoals" < 0, false)
              OR coalesce("OnIce_F_scoreAdjustedShotsAttempts" < 0, false)
              OR coalesce("OnIce_F_reboundxGoals" < 0, false)
              OR coalesce("OnIce_F_xGoals_with_earned_rebounds" < 0, false)
              OR coalesce("OnIce_A_xOnGoal" < 0, false)
              OR coalesce("OnIce_A_flurryAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_A_scoreVenueAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_A_flurryScoreVenueAdjustedxGoals" < 0, false)
              OR coalesce("OnIce_A_lowDangerxGoals" < 0, false)
              OR coalesce("OnIce_A_mediumDangerxGoals" < 0, false)
              OR coalesce("OnIce_A_highDangerxGoals" < 0, false)
              OR coalesce("OnIce_A_scoreAdjustedShotsAttempts" < 0, false)
              OR coalesce("OnIce_A_reboundxGoals" < 0, false)
              OR coalesce("OnIce_A_xGoals_with_earned_rebounds" < 0, false)
              OR coalesce("OffIce_F_xGoals" < 0, false)
              OR coalesce("OffIce_A_xGoals" < 0, false)
              OR coalesce("xGoalsForAfterShifts" < 0, false)
              OR coalesce("xGoalsAgainstAfterShifts" < 0, false)
              OR coalesce("corsiForAfterShifts" < 0, false) THEN 'negative_metric'
              WHEN coalesce(max(CASE WHEN situation = 'all' THEN 1 ELSE 0 END) OVER (PARTITION BY playerId, season, loaded_at), 0) = 0 THEN 'missing_all'
         END AS reason
  FROM skater_situations
)
