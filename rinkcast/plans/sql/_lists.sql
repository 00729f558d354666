-- List entries trimmed and unquoted, numbered per list; outside entries parsed.
entries AS (
  SELECT list_id, source, edition, line_no,
         CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
              THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE t END AS value
  FROM (SELECT *, regexp_replace(entry, '^[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
        FROM ranked_lists)
),
listed AS (
  SELECT list_id, source, edition,
         CAST(row_number() OVER (PARTITION BY list_id ORDER BY line_no) AS INTEGER) AS position, value
  FROM entries WHERE value <> ''
),
parsed AS (
  SELECT list_id, source, edition, position,
         CASE WHEN m THEN TRY_CAST(regexp_extract(value, p, 1) AS INTEGER) END AS list_rank,
         CASE WHEN m THEN trim(regexp_extract(value, p, 2)) END AS player_name,
         CASE WHEN m THEN regexp_extract(value, p, 3) END AS team,
         CASE WHEN m THEN regexp_extract(value, p, 4) END AS pos,
         CASE WHEN m THEN TRY_CAST(regexp_extract(value, p, 5) AS INTEGER) END AS pos_rank
  FROM (SELECT *, '^([0-9]+)\. *(.+?), *([A-Za-z.]{2,}) *\(([A-Za-z]+)([0-9]+)\)$' AS p,
               regexp_matches(value, '^([0-9]+)\. *(.+?), *([A-Za-z.]{2,}) *\(([A-Za-z]+)([0-9]+)\)$') AS m
        FROM listed WHERE source = 'outside')
),
own AS (
  SELECT edition, name,
         CASE upper(team) WHEN 'ANH' THEN 'ANA' WHEN 'ARI' THEN 'UTA' WHEN 'ATL' THEN 'WPG' WHEN 'CLS' THEN 'CBJ'
              WHEN 'L.A' THEN 'LAK' WHEN 'LA' THEN 'LAK' WHEN 'MON' THEN 'MTL' WHEN 'N.J' THEN 'NJD'
              WHEN 'NJ' THEN 'NJD' WHEN 'S.J' THEN 'SJS' WHEN 'SJ' THEN 'SJS' WHEN 'T.B' THEN 'TBL'
              WHEN 'TB' THEN 'TBL' WHEN 'WAS' THEN 'WSH' ELSE upper(team) END AS team,
         list_id AS own_list_id,
         CAST(row_number() OVER (PARTITION BY list_id ORDER BY position) AS INTEGER) AS own_rank
  FROM (SELECT *, trim(regexp_extract(value, '^(.*)-([^-]*)$', 1)) AS name,
               trim(regexp_extract(value, '^(.*)-([^-]*)$', 2)) AS team
        FROM listed WHERE source = 'own' AND contains(value, '-'))
  WHERE name <> '' AND team <> ''
),
outside AS (
  SELECT edition, player_name AS name,
         CASE upper(team) WHEN 'ANH' THEN 'ANA' WHEN 'ARI' THEN 'UTA' WHEN 'ATL' THEN 'WPG' WHEN 'CLS' THEN 'CBJ'
              WHEN 'L.A' THEN 'LAK' WHEN 'LA' THEN 'LAK' WHEN 'MON' THEN 'MTL' WHEN 'N.J' THEN 'NJD'
              WHEN 'NJ' THEN 'NJD' WHEN 'S.J' THEN 'SJS' WHEN 'SJ' THEN 'SJS' WHEN 'T.B' THEN 'TBL'
              WHEN 'TB' THEN 'TBL' WHEN 'WAS' THEN 'WSH' ELSE upper(team) END AS team,
         list_id AS outside_list_id, list_rank AS outside_rank
  FROM parsed WHERE list_rank IS NOT NULL
),
compared AS (
  SELECT coalesce(o.edition, x.edition) AS edition, coalesce(o.name, x.name) AS name,
         coalesce(o.team, x.team) AS team, own_list_id, own_rank, outside_list_id, outside_rank,
         outside_rank - own_rank AS rank_gap
  FROM own o FULL OUTER JOIN outside x ON o.edition = x.edition AND o.name = x.name AND o.team = x.team
)
