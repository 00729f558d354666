WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT coalesce(Assists, 0) AS Assists, coalesce(Blocked_Shots, 0) AS Blocked_Shots,
       coalesce(Faceoffs_Lost, 0) AS Faceoffs_Lost, coalesce(Faceoffs_Won, 0) AS Faceoffs_Won,
       coalesce(Fantasy_Points, 0) AS Fantasy_Points, coalesce(Goals, 0) AS Goals, coalesce(Hits, 0) AS Hits,
       coalesce(PIM, 0) AS PIM, coalesce(PP_Assists, 0) AS PP_Assists, coalesce(PP_Goals, 0) AS PP_Goals,
       coalesce(Plus_Minus, 0) AS Plus_Minus, coalesce(SH_Assists, 0) AS SH_Assists,
       coalesce(SH_Goals, 0) AS SH_Goals, coalesce(games_played, 0) AS games_played, name,
       coalesce(playerId, 0) AS playerId, position, coalesce(season, 0) AS season, team
FROM panel
