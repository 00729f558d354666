WITH rows AS (
  SELECT DISTINCT * FROM skater_situations WHERE situation IN ('all', '5on5', '5on4', '4on5', 'other')
)
SELECT season, name, count(DISTINCT playerId) AS n_players, count(*) AS n_rows
FROM rows GROUP BY season, name HAVING count(DISTINCT playerId) >= 2
