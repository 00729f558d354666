WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, {{members}}, {{lists}},
aliases AS (
  SELECT unnest(['ANH', 'ARI', 'ATL', 'CLS', 'L.A', 'LA', 'MON', 'N.J', 'NJ', 'S.J', 'SJ', 'T.B', 'TB', 'WAS']) AS old,
         unnest(['ANA', 'UTA', 'WPG', 'CBJ', 'LAK', 'LAK', 'MTL', 'NJD', 'NJD', 'SJS', 'SJS', 'TBL', 'TBL', 'WSH']) AS new
),
forecast AS (
  SELECT a.run_id, a.playerId, a.prediction, a.rank, t.target_season,
         CASE WHEN ok THEN regexp_extract(name, p, 1, 's') END AS player,
         CASE WHEN ok THEN regexp_extract(name, p, 2, 's') END AS old_team,
         CASE WHEN ok THEN regexp_extract(name, p, 4, 's') END AS position
  FROM (SELECT *, '^(.*)_([^_]*)_([^_]*)_([^_]*)$' AS p,
               coalesce(regexp_matches(name, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 's'), false) AS ok FROM avg_all) a
  JOIN (SELECT DISTINCT run_id, target_season FROM ensemble_members) t USING (run_id)
),
sheet AS (
  SELECT f.* EXCLUDE (old_team), coalesce(x.new, old_team) AS team,
         CAST(row_number() OVER (PARTITION BY run_id, position ORDER BY rank) AS INTEGER) AS position_rank
  FROM forecast f LEFT JOIN aliases x ON old_team = x.old
),
best AS (SELECT edition, name, team, min(outside_rank) AS outside_rank FROM outside GROUP BY ALL)
SELECT s.run_id, s.playerId, s.player, s.team, s.position, s.prediction, s.rank, s.position_rank,
       u.Fantasy_Points AS last_score, b.outside_rank, b.outside_rank - s.rank AS rank_gap
FROM sheet s
LEFT JOIN upanel u ON u.playerId = s.playerId AND u.season = s.target_season - 1
LEFT JOIN best b ON b.edition = s.target_season AND b.name = s.player AND b.team = s.team
