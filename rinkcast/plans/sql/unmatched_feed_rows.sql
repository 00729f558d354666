WITH {{box}}, {{wide}}, {{pairs}}, {{unmatched}}
SELECT 'situational' AS feed, season, playerId, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no, name,
       CAST(games_played AS BIGINT) AS games, all_I_F_shotsOnGoal AS sog, all_I_F_hits AS hits
FROM situ_unmatched
UNION ALL
SELECT 'boxscore', season, NULL::BIGINT, file_name, line_no, player_name, games,
       CAST(sog AS DOUBLE), CAST(hits AS DOUBLE)
FROM box_unmatched
