WITH {{box}}, {{wide}}, {{namekey}},
panel_by_name AS (
  SELECT DISTINCT season, key AS Name, playerId, g AS Goals, a AS Assists, plus_minus AS Plus_Minus, pim AS PIM,
         pp_g AS PP_Goals, pp_a AS PP_Assists, sh_g AS SH_Goals, sh_a AS SH_Assists, faceoffsWon AS Faceoffs_Won,
         faceoffsLost AS Faceoffs_Lost, hits AS Hits, blk AS Blocked_Shots, Fantasy_Points
  FROM nk_scored
)
SELECT CASE WHEN season IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY season IS NULL ORDER BY season) - 1 AS BIGINT) END AS season,
       CAST(0 AS BIGINT) AS Name,
       CASE WHEN playerId IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY playerId IS NULL ORDER BY playerId) - 1 AS BIGINT) END AS playerId,
       CASE WHEN Goals IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Goals IS NULL ORDER BY Goals) - 1 AS BIGINT) END AS Goals,
       CASE WHEN Assists IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Assists IS NULL ORDER BY Assists) - 1 AS BIGINT) END AS Assists,
       CASE WHEN Plus_Minus IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Plus_Minus IS NULL ORDER BY Plus_Minus) - 1 AS BIGINT) END AS Plus_Minus,
       CASE WHEN PIM IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY PIM IS NULL ORDER BY PIM) - 1 AS BIGINT) END AS PIM,
       CASE WHEN PP_Goals IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY PP_Goals IS NULL ORDER BY PP_Goals) - 1 AS BIGINT) END AS PP_Goals,
       CASE WHEN PP_Assists IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY PP_Assists IS NULL ORDER BY PP_Assists) - 1 AS BIGINT) END AS PP_Assists,
       CASE WHEN SH_Goals IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY SH_Goals IS NULL ORDER BY SH_Goals) - 1 AS BIGINT) END AS SH_Goals,
       CASE WHEN SH_Assists IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY SH_Assists IS NULL ORDER BY SH_Assists) - 1 AS BIGINT) END AS SH_Assists,
       CASE WHEN Faceoffs_Won IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Faceoffs_Won IS NULL ORDER BY Faceoffs_Won) - 1 AS BIGINT) END AS Faceoffs_Won,
       CASE WHEN Faceoffs_Lost IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Faceoffs_Lost IS NULL ORDER BY Faceoffs_Lost) - 1 AS BIGINT) END AS Faceoffs_Lost,
       CASE WHEN Hits IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Hits IS NULL ORDER BY Hits) - 1 AS BIGINT) END AS Hits,
       CASE WHEN Blocked_Shots IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Blocked_Shots IS NULL ORDER BY Blocked_Shots) - 1 AS BIGINT) END AS Blocked_Shots,
       CASE WHEN Fantasy_Points IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY Fantasy_Points IS NULL ORDER BY Fantasy_Points) - 1 AS BIGINT) END AS Fantasy_Points
FROM panel_by_name
