identity AS (
  SELECT playerId,
         concat_ws('_', coalesce(name, 'nan'), coalesce(team, 'nan'), coalesce(CAST(season AS VARCHAR), 'nan'),
                   coalesce(position, 'nan')) AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY playerId ORDER BY season DESC, name ASC NULLS LAST,
                                     team ASC NULLS LAST, position ASC NULLS LAST) AS _r FROM panel)
  WHERE _r = 1
)
