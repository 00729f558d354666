WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, h(k) AS (VALUES (1), (2), (3)),
L AS (SELECT max(season) AS L FROM upanel)
SELECT p.playerId, h.k AS horizon, p.games_played, p.team
FROM upanel p CROSS JOIN h CROSS JOIN L
WHERE p.season = L.L
  AND (SELECT count(*) FROM upanel q WHERE q.playerId = p.playerId
         AND q.season BETWEEN L.L - h.k + 1 AND L.L) = h.k
