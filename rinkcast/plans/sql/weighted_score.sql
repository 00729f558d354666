WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}
SELECT playerId, season, file_name, line_no, Fantasy_Points FROM scored
