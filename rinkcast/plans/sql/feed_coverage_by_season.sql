WITH r AS (
  SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY playerId, season) AS is_latest FROM skater_situations
)
SELECT season, situation, count(*) AS n_rows,
       count(DISTINCT CASE WHEN is_latest THEN playerId END) AS n_players,
       count(*) FILTER (WHERE NOT is_latest) AS n_late_rows
FROM r GROUP BY season, situation
