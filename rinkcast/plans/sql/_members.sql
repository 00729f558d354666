-- Complete members and their prediction rows, identical rows once.
members AS (
  SELECT DISTINCT run_id, horizon, family, member, target_season FROM ensemble_members WHERE status = 'complete'
),
mrows AS (
  SELECT DISTINCT p.* FROM member_predictions p
  JOIN members m USING (run_id, horizon, family, member)
),
sums AS (
  SELECT run_id, playerId, min(name) AS name, coalesce(sum(prediction), 0.0) AS prediction_sum,
         CAST(count(prediction) AS INTEGER) AS n_predicted
  FROM mrows GROUP BY run_id, playerId
),
run_sizes AS (SELECT run_id, count(*) AS n FROM members GROUP BY run_id),
avg_all AS (
  SELECT s.run_id, s.playerId, s.name, s.prediction_sum / r.n AS prediction, s.n_predicted AS n_members,
         CAST(row_number() OVER (PARTITION BY s.run_id ORDER BY s.prediction_sum / r.n DESC, s.playerId) AS INTEGER) AS rank
  FROM sums s JOIN run_sizes r USING (run_id)
)
