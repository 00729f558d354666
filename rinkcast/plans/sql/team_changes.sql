WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT a.playerId, a.season, b.team AS team_before, a.team AS team_after
FROM upanel a JOIN upanel b ON a.playerId = b.playerId AND b.season = a.season - 1
WHERE a.team IS NOT NULL AND b.team IS NOT NULL AND a.team <> b.team
