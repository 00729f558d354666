WITH {{box}}, {{wide}}, {{pairs}}
SELECT playerId, season, name, games_played, all_I_F_shotsOnGoal, all_I_F_hits, file_name, line_no,
       Assists, Plus_Minus, PP_Goals, PP_Assists, SH_Goals, SH_Assists
FROM pairs
