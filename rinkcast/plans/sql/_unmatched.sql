situ_unmatched AS (
  SELECT * FROM wide w WHERE NOT EXISTS (
    SELECT 1 FROM box_distinct b WHERE w.season = b.season AND w.name = b.player_name
      AND w.games_played = b.games AND w.all_I_F_shotsOnGoal = b.sog AND w.all_I_F_hits = b.hits)
),
box_unmatched AS (
  SELECT * FROM box_distinct b WHERE NOT EXISTS (
    SELECT 1 FROM wide w WHERE w.season = b.season AND w.name = b.player_name
      AND w.games_played = b.games AND w.all_I_F_shotsOnGoal = b.sog AND w.all_I_F_hits = b.hits)
)
