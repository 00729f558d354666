-- Fingerprint link of the wide situational rows and the distinct box rows.
box_distinct AS (
  SELECT first(file_name ORDER BY file_name, line_no) AS file_name,
         first(line_no ORDER BY file_name, line_no) AS line_no,
         season, player_name, team, pos, games, g, a, pts, plus_minus, pim, sog, gwg,
         pp_g, pp_a, sh_g, sh_a, hits, blk
  FROM box
  GROUP BY season, player_name, team, pos, games, g, a, pts, plus_minus, pim, sog, gwg,
           pp_g, pp_a, sh_g, sh_a, hits, blk
),
pairs AS (
  SELECT w.*, b.file_name, b.line_no, b.a AS Assists, b.plus_minus AS Plus_Minus,
         b.pp_g AS PP_Goals, b.pp_a AS PP_Assists, b.sh_g AS SH_Goals, b.sh_a AS SH_Assists
  FROM wide w JOIN box_distinct b
    ON w.season = b.season AND w.name = b.player_name AND w.games_played = b.games
   AND w.all_I_F_shotsOnGoal = b.sog AND w.all_I_F_hits = b.hits
)
