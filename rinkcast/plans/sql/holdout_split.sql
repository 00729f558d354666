WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, h(k) AS (VALUES (1), (2), (3)),
fam(family) AS (VALUES ('neural_net'), ('random_forest')),
mem(member) AS (VALUES (0), (1), (2), (3)),
tw AS (
  SELECT t.playerId, h.k AS horizon, t.season AS target_season
  FROM upanel t CROSS JOIN h
  WHERE (SELECT count(*) FROM upanel q WHERE q.playerId = t.playerId
           AND q.season BETWEEN t.season - h.k AND t.season) = h.k + 1
)
SELECT horizon, family, member, playerId, target_season,
       (('0x' || substr(md5('42:' || horizon || ':' || family || ':' || member || ':' || playerId || ':' || target_season), 1, 8))::BIGINT % 100) < 75 AS in_train
FROM tw CROSS JOIN fam CROSS JOIN mem
