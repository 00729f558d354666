WITH j AS (
  SELECT c.c_custkey, year(o.o_orderdate) AS season, c.c_nationkey, c.c_mktsegment,
         o.o_orderstatus, CAST(o.o_totalprice AS DECIMAL(38,4)) AS price
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  WHERE o.o_orderdate IS NOT NULL
)
SELECT CAST(j.c_custkey AS BIGINT) AS custkey, CAST(j.season AS INTEGER) AS season, n.n_name AS team,
       j.c_mktsegment AS position, count(*) AS games_played,
       CAST(sum(price) AS DOUBLE) AS all_total,
       CAST(sum(CASE WHEN o_orderstatus = 'F' THEN price END) AS DOUBLE) AS F_total,
       CAST(sum(CASE WHEN o_orderstatus = 'O' THEN price END) AS DOUBLE) AS O_total,
       CAST(sum(CASE WHEN o_orderstatus = 'P' THEN price END) AS DOUBLE) AS P_total
FROM j LEFT JOIN nation n ON j.c_nationkey = n.n_nationkey
GROUP BY j.c_custkey, j.season, n.n_name, j.c_mktsegment
