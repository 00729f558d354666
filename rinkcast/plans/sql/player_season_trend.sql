WITH {{box}}, {{wide}}, {{pairs}}, {{panel}},
recent AS (
  SELECT * FROM upanel
  WHERE season > (SELECT max(season) FROM upanel) - 3 AND Fantasy_Points IS NOT NULL
)
SELECT playerId, count(*) AS n_seasons, regr_slope(Fantasy_Points, CAST(season AS DOUBLE)) AS slope
FROM recent GROUP BY playerId HAVING count(*) = 3
