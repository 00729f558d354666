WITH {{box}}, {{wide}}, {{namekey}}
SELECT 'situational' AS feed, season, playerId, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no, key FROM nk_situ
UNION ALL
SELECT 'boxscore', season, NULL::BIGINT, file_name, line_no, key FROM nk_box
