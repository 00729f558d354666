WITH {{box}},
wl AS (
  SELECT max(CASE WHEN statistic = 'Goals' THEN weight END) AS w_goals,
         max(CASE WHEN statistic = 'Assists' THEN weight END) AS w_assists,
         max(CASE WHEN statistic = '+/-' THEN weight END) AS w_pm,
         max(CASE WHEN statistic = 'PIM' THEN weight END) AS w_pim,
         max(CASE WHEN statistic = 'PP_Goals' THEN weight END) AS w_ppg,
         max(CASE WHEN statistic = 'PP_Assists' THEN weight END) AS w_ppa,
         max(CASE WHEN statistic = 'SH_Goals' THEN weight END) AS w_shg,
         max(CASE WHEN statistic = 'SH_Assists' THEN weight END) AS w_sha
  FROM scoring_weights WHERE preset = 'legacy'
)
SELECT file_name, line_no, season, player_name,
       CAST(g * w_goals + a * w_assists + plus_minus * w_pm + pim * w_pim + pp_g * w_ppg
            + pp_a * w_ppa + sh_g * w_shg + sh_a * w_sha AS DOUBLE) AS Fantasy_Points
FROM box CROSS JOIN wl
WHERE g IS NOT NULL AND a IS NOT NULL AND plus_minus IS NOT NULL AND pim IS NOT NULL
  AND pp_g IS NOT NULL AND pp_a IS NOT NULL AND sh_g IS NOT NULL AND sh_a IS NOT NULL
