WITH {{box}}
SELECT file_name, line_no, season, player_name, games, sog, hits, plus_minus, a, pp_g, pp_a, sh_g, sh_a
FROM box
