WITH {{situ_checked}}, {{box}},
rejected AS (
  SELECT DISTINCT playerId, season, situation, loaded_at, reason FROM checked WHERE reason IS NOT NULL
)
SELECT 'situational' AS feed, season, reason, count(*) AS n_rows FROM rejected GROUP BY season, reason
UNION ALL
SELECT 'boxscore', TRY_CAST(regexp_extract(file_name, 'boxscore([0-9]{4})', 1) AS INTEGER), kind, count(*)
FROM box_kind WHERE kind IN ('field_count', 'not_integer') GROUP BY ALL
