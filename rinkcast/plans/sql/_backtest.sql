bt_rows AS (
  SELECT a.run_id, a.playerId, a.prediction, u.Fantasy_Points AS actual
  FROM avg_all a
  JOIN (SELECT DISTINCT run_id, target_season FROM ensemble_members) t USING (run_id)
  JOIN upanel u ON u.playerId = a.playerId AND u.season = t.target_season
  WHERE a.prediction IS NOT NULL AND u.Fantasy_Points IS NOT NULL
),
bt AS (
  SELECT *, predicted_rank - actual_rank AS rank_gap FROM (
    SELECT run_id, playerId, prediction, actual,
           rank() OVER (PARTITION BY run_id ORDER BY prediction DESC) AS predicted_rank,
           rank() OVER (PARTITION BY run_id ORDER BY actual DESC) AS actual_rank
    FROM bt_rows)
)
