WITH {{box}}, {{wide}}, {{namekey}}
SELECT playerId, season, file_name, line_no, key, Fantasy_Points FROM nk_scored
