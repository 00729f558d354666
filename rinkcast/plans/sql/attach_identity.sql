WITH {{box}}, {{wide}}, {{pairs}}, {{panel}}, {{identity}}, {{members}}
SELECT a.run_id, a.playerId, i.name, a.prediction,
       CAST(row_number() OVER (PARTITION BY a.run_id ORDER BY a.prediction DESC, a.playerId) AS INTEGER) AS rank
FROM avg_all a JOIN identity i USING (playerId)
