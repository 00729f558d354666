-- Name-keyed sides: 'all' rows of the latest delivery (once) and every box row; only ARI recoded.
nk_situ AS (
  SELECT DISTINCT playerId, season, name, CASE WHEN team = 'ARI' THEN 'UTA' ELSE team END AS team,
         name || '-' || CASE WHEN team = 'ARI' THEN 'UTA' ELSE team END AS key,
         CASE WHEN isnan(faceoffsWon) THEN NULL ELSE faceoffsWon END AS faceoffsWon,
         CASE WHEN isnan(faceoffsLost) THEN NULL ELSE faceoffsLost END AS faceoffsLost,
         loaded_at
  FROM situ_latest WHERE situation = 'all'
),
nk_box AS (
  SELECT *, player_name || '-' || CASE WHEN team = 'ARI' THEN 'UTA' ELSE team END AS key FROM box
),
nk_pairs AS (
  SELECT s.season, s.key, s.playerId, b.file_name, b.line_no, b.g, b.a, b.plus_minus, b.pim, b.pp_g, b.pp_a,
         b.sh_g, b.sh_a, b.hits, b.blk, s.faceoffsWon, s.faceoffsLost
  FROM nk_situ s JOIN nk_box b ON s.season = b.season AND s.key = b.key
),
w1 AS (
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
  FROM scoring_weights WHERE preset = 'v1'
),
nk_scored AS (
  SELECT p.*,
         CAST(g * w_goals + a * w_assists + plus_minus * w_pm + pim * w_pim + pp_g * w_ppg + pp_a * w_ppa
              + sh_g * w_shg + sh_a * w_sha + CAST(trunc(faceoffsWon) AS BIGINT) * w_fw
              + CAST(trunc(faceoffsLost) AS BIGINT) * w_fl + hits * w_hits + blk * w_blk AS DOUBLE) AS Fantasy_Points
  FROM nk_pairs p CROSS JOIN w1
  WHERE g IS NOT NULL AND a IS NOT NULL AND plus_minus IS NOT NULL AND pim IS NOT NULL AND pp_g IS NOT NULL
    AND pp_a IS NOT NULL AND sh_g IS NOT NULL AND sh_a IS NOT NULL AND hits IS NOT NULL AND blk IS NOT NULL
    AND faceoffsWon IS NOT NULL AND faceoffsLost IS NOT NULL
)
