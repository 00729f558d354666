WITH {{members}},
sizes AS (SELECT run_id, horizon, family, count(*) AS n FROM members GROUP BY ALL),
g AS (
  SELECT run_id, horizon, family, playerId, coalesce(sum(prediction), 0.0) AS s
  FROM mrows GROUP BY ALL
)
SELECT g.run_id, g.horizon, g.family, g.playerId, g.s / sizes.n AS prediction,
       CAST(row_number() OVER (PARTITION BY g.run_id, g.horizon, g.family ORDER BY g.s / sizes.n DESC, g.playerId) AS INTEGER) AS rank
FROM g JOIN sizes USING (run_id, horizon, family)
