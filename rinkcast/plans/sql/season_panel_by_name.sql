WITH {{box}}, {{wide}}, {{namekey}}
SELECT DISTINCT season, key AS Name, playerId, g AS Goals, a AS Assists, plus_minus AS Plus_Minus, pim AS PIM,
       pp_g AS PP_Goals, pp_a AS PP_Assists, sh_g AS SH_Goals, sh_a AS SH_Assists, faceoffsWon AS Faceoffs_Won,
       faceoffsLost AS Faceoffs_Lost, hits AS Hits, blk AS Blocked_Shots, Fantasy_Points
FROM nk_scored
