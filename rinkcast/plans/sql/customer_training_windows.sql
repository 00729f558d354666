WITH p AS (
  SELECT CAST(o.o_custkey AS BIGINT) AS custkey, CAST(year(o.o_orderdate) AS INTEGER) AS season,
         CAST(sum(CAST(o.o_totalprice AS DECIMAL(38,4))) AS DOUBLE) AS all_total
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  WHERE o.o_orderdate IS NOT NULL GROUP BY ALL
), h(k) AS (VALUES (1), (2), (3))
SELECT t.custkey, h.k AS horizon, t.season AS target_season, t.all_total AS label
FROM p t CROSS JOIN h
WHERE (SELECT count(*) FROM p q WHERE q.custkey = t.custkey AND q.season BETWEEN t.season - h.k AND t.season) = h.k + 1
