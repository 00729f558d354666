WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, h(k) AS (VALUES (1), (2), (3))
SELECT p.playerId, h.k AS horizon, p.season AS first_season, p.season + h.k - 1 AS last_season
FROM upanel p CROSS JOIN h
WHERE (SELECT count(*) FROM upanel q WHERE q.playerId = p.playerId
         AND q.season BETWEEN p.season AND p.season + h.k - 1) = h.k
