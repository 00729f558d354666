WITH {{box}}
SELECT file_name, line_no, season, player_name AS name, games AS games_played,
       sog AS all_I_F_shotsOnGoal, hits AS all_I_F_hits, plus_minus AS Plus_Minus, a AS Assists,
       pp_g AS PP_Goals, pp_a AS PP_Assists, sh_g AS SH_Goals, sh_a AS SH_Assists
FROM box
