-- Box-score lines parsed by position. A quoted field occurs only as the first
-- (name) field in these files; it may hold commas and doubled quotes.
box_lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM boxscore_raw
),
box_fields AS (
  SELECT *,
         CASE WHEN regexp_full_match(clean, '"((?:[^"]|"")*)"(,.*)?')
              THEN list_concat(
                     [replace(regexp_extract(clean, '^"((?:[^"]|"")*)"(,.*)?$', 1), '""', '"')],
                     CASE WHEN regexp_extract(clean, '^"((?:[^"]|"")*)"(,.*)?$', 2) = '' THEN []::VARCHAR[]
                          ELSE string_split(substr(regexp_extract(clean, '^"((?:[^"]|"")*)"(,.*)?$', 2), 2), ',') END)
              ELSE string_split(clean, ',') END AS f
  FROM box_lines
),
box_kind AS (
  SELECT *,
         CASE WHEN line_no <= 2 OR clean = '' THEN 'skip'
              WHEN len(f) <> 17 THEN 'field_count'
              WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+')
                   OR NOT list_bool_and([regexp_full_match(x, '([+-]?[0-9]+)?') FOR x IN f[5:17]]) THEN 'not_integer'
              ELSE 'data' END AS kind
  FROM box_fields
),
box AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_extract(file_name, 'boxscore([0-9]{4})', 1) AS INTEGER) AS season,
         f[1] AS player_name, f[2] AS team, f[3] AS pos,
         TRY_CAST(NULLIF(f[4], '') AS BIGINT) AS games, TRY_CAST(NULLIF(f[5], '') AS BIGINT) AS g,
         TRY_CAST(NULLIF(f[6], '') AS BIGINT) AS a, TRY_CAST(NULLIF(f[7], '') AS BIGINT) AS pts,
         TRY_CAST(NULLIF(f[8], '') AS BIGINT) AS plus_minus, TRY_CAST(NULLIF(f[9], '') AS BIGINT) AS pim,
         TRY_CAST(NULLIF(f[10], '') AS BIGINT) AS sog, TRY_CAST(NULLIF(f[11], '') AS BIGINT) AS gwg,
         TRY_CAST(NULLIF(f[12], '') AS BIGINT) AS pp_g, TRY_CAST(NULLIF(f[13], '') AS BIGINT) AS pp_a,
         TRY_CAST(NULLIF(f[14], '') AS BIGINT) AS sh_g, TRY_CAST(NULLIF(f[15], '') AS BIGINT) AS sh_a,
         TRY_CAST(NULLIF(f[16], '') AS BIGINT) AS hits, TRY_CAST(NULLIF(f[17], '') AS BIGINT) AS blk
  FROM box_kind WHERE kind = 'data'
)
