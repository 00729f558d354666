WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, h(k) AS (VALUES (1), (2), (3))
SELECT t.playerId, h.k AS horizon, t.season AS target_season, coalesce(t.Fantasy_Points, 0.0) AS label
FROM upanel t CROSS JOIN h
WHERE (SELECT count(*) FROM upanel q WHERE q.playerId = t.playerId
         AND q.season BETWEEN t.season - h.k AND t.season) = h.k + 1
