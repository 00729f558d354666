WITH {{members}},
preds AS (SELECT DISTINCT * FROM member_predictions),
orphans AS (
  SELECT run_id, horizon, family, member, count(*) AS n_rows FROM preds p
  WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.run_id = p.run_id AND m.horizon = p.horizon
                    AND m.family = p.family AND m.member = p.member)
  GROUP BY ALL
)
SELECT o.run_id, o.horizon, o.family, o.member,
       (SELECT min(status) FROM ensemble_members e WHERE e.run_id = o.run_id AND e.horizon = o.horizon
          AND e.family = o.family AND e.member = o.member) AS status,
       o.n_rows
FROM orphans o
