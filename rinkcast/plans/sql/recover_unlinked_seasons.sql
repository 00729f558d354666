WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, {{unmatched}},
candidates AS (
  SELECT w.*, b.file_name, b.line_no, b.player_name, b.sog, b.hits, b.a AS Assists, b.plus_minus AS Plus_Minus,
         b.pp_g AS PP_Goals, b.pp_a AS PP_Assists, b.sh_g AS SH_Goals, b.sh_a AS SH_Assists,
         count(*) OVER (PARTITION BY w.season, w.games_played, trim(nfc_normalize(w.name), ' ')) AS n
  FROM situ_unmatched w JOIN box_unmatched b
    ON w.season = b.season AND w.games_played = b.games
   AND trim(nfc_normalize(w.name), ' ') = trim(nfc_normalize(b.player_name), ' ')
)
SELECT playerId, season, file_name, line_no, name, name <> player_name AS name_differs,
       CAST(sog - all_I_F_shotsOnGoal AS DOUBLE) AS sog_gap, CAST(hits - all_I_F_hits AS DOUBLE) AS hits_gap,
       CAST(CAST(all_I_F_goals AS DECIMAL(24,6)) * w_goals + CAST(Assists AS DECIMAL(24,6)) * w_assists
          + CAST(Plus_Minus AS DECIMAL(24,6)) * w_pm + CAST(all_I_F_penalityMinutes AS DECIMAL(24,6)) * w_pim
          + CAST(PP_Goals AS DECIMAL(24,6)) * w_ppg + CAST(PP_Assists AS DECIMAL(24,6)) * w_ppa
          + CAST(SH_Goals AS DECIMAL(24,6)) * w_shg + CAST(SH_Assists AS DECIMAL(24,6)) * w_sha
          + CAST(all_faceoffsWon AS DECIMAL(24,6)) * w_fw + CAST(all_faceoffsLost AS DECIMAL(24,6)) * w_fl
          + CAST(all_I_F_hits AS DECIMAL(24,6)) * w_hits
          + CAST(all_shotsBlockedByPlayer AS DECIMAL(24,6)) * w_blk AS DOUBLE) AS Fantasy_Points
FROM candidates CROSS JOIN w2 WHERE n = 1
