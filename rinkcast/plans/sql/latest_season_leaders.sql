WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT CAST(row_number() OVER (ORDER BY Fantasy_Points DESC, playerId, name, team) AS INTEGER) AS rank,
       playerId, name, team, Fantasy_Points
FROM panel
WHERE season = (SELECT max(season) FROM panel) AND Fantasy_Points IS NOT NULL
ORDER BY Fantasy_Points DESC, playerId, name, team
LIMIT 5
